SELECT borough, time_of_day, count(*) AS trips, count(*) FILTER (is_tipped) AS tipped_trips,
       sum(rounded_total)::DECIMAL(18, 2) AS revenue
FROM $placed_fact_trips JOIN $day_parts ON hour_of_day = hour(tpep_pickup_datetime)
GROUP BY ALL

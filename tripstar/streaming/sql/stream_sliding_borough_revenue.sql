SELECT coalesce(borough, 'Unknown') AS borough,
       time_bucket(INTERVAL 15 MINUTE, tpep_dropoff_datetime) - to_minutes(back) AS window_start,
       count(*) AS trips, sum(rounded_total)::DECIMAL(18, 2) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM $fact_trips)
LEFT JOIN $current_locations ON location_id = pulocationid
GROUP BY 1, 2

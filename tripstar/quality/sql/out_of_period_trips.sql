SELECT load_year, load_month,
       date_diff('month', tpep_pickup_datetime, make_date(load_year, load_month, 1))::INT
           AS months_late,
       count(*) AS trips, count(*) FILTER (store_and_fwd_flag = 'Y') AS forwarded,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       count(*) / sum(count(*)) OVER (PARTITION BY load_year, load_month) AS share
FROM trips_raw
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY load_year, load_month, months_late

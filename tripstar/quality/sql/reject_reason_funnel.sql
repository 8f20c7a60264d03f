SELECT load_year, load_month,
       CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance_positive'
            WHEN (trip_duration_minutes > 0) IS NOT TRUE THEN 'time_order'
            WHEN (trip_distance <= 1000 AND fare_amount <= 10000 AND total_amount <= 10000)
                IS NOT TRUE THEN 'caps'
            WHEN trip_duration_minutes NOT BETWEEN 1 AND 300 THEN 'duration'
            WHEN (fare_amount >= 0 AND total_amount >= 0 AND tip_amount >= 0
                  AND tolls_amount >= 0 AND extra >= 0) IS NOT TRUE THEN 'non_negative'
            WHEN (ratecodeid BETWEEN 1 AND 6) IS NOT TRUE THEN 'ratecode'
            ELSE 'kept'
       END AS outcome,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY load_year, load_month) AS share
FROM $measured_trips
GROUP BY load_year, load_month, outcome

SELECT *, 60 * miles::DOUBLE / minutes::DOUBLE AS speed_mph
FROM (
    SELECT coalesce(pickup_borough, 'Unknown') AS pickup_borough,
           coalesce(dropoff_borough, 'Unknown') AS dropoff_borough,
           coalesce(time_of_day, 'Unknown') AS time_of_day, count(*) AS trips,
           sum(trip_distance)::DECIMAL(18, 2) AS miles,
           sum(trip_duration_minutes)::DECIMAL(18, 2) AS minutes
    FROM $joined_facts
    WHERE trip_distance IS NOT NULL AND trip_duration_minutes > 0
    GROUP BY 1, 2, 3)

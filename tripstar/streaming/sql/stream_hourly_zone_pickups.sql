SELECT pulocationid AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       count(*) AS pickups, sum(coalesce(passenger_count, 1))::BIGINT AS passengers
FROM $accepted_trips
WHERE pulocationid IS NOT NULL
GROUP BY ALL

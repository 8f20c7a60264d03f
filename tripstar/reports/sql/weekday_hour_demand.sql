SELECT (isodow(pickup_datetime) - 1)::SMALLINT AS weekday, hour(pickup_datetime)::SMALLINT AS hour,
       count(*) AS trips, count(DISTINCT pickup_datetime::DATE) AS active_days,
       count(*) / count(DISTINCT pickup_datetime::DATE) AS trips_per_day,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       avg(trip_duration_minutes::DOUBLE) AS mean_duration_minutes
FROM $joined_facts
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL

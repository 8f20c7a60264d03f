SELECT * REPLACE (
    (SELECT coalesce(max(datetime_id), 0) FROM datetime_dim)
        + row_number() OVER (ORDER BY full_datetime) AS datetime_id)
FROM $datetime_dimension ANTI JOIN datetime_dim USING (full_datetime)
WHERE full_datetime IN (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) FROM $accepted_trips)

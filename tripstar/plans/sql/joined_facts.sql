-- Stored facts with their times and places, null where a key does not resolve.
SELECT f.*,
       pt.full_datetime AS pickup_datetime, dt.full_datetime AS dropoff_datetime,
       pt.is_weekend, pt.time_of_day,
       pl.location_id AS pickup_location_id, pl.borough AS pickup_borough, pl.zone AS pickup_zone,
       dl.location_id AS dropoff_location_id, dl.borough AS dropoff_borough, dl.zone AS dropoff_zone
FROM trips_fact f
LEFT JOIN datetime_dim pt ON pt.datetime_id = f.pickup_datetime_id
LEFT JOIN datetime_dim dt ON dt.datetime_id = f.dropoff_datetime_id
LEFT JOIN location_dim pl ON pl.location_sk = f.pickup_location_sk
LEFT JOIN location_dim dl ON dl.location_sk = f.dropoff_location_sk

SELECT src_row, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance
FROM $measured_trips
WHERE trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime

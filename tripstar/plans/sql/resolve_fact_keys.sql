SELECT src_row, pt.datetime_id AS pickup_datetime_id, dt.datetime_id AS dropoff_datetime_id,
       pl.location_sk AS pickup_location_sk, dl.location_sk AS dropoff_location_sk,
       pt.datetime_id IS NOT NULL AND dt.datetime_id IS NOT NULL
           AND pl.location_sk IS NOT NULL AND dl.location_sk IS NOT NULL AS resolved
FROM trips_raw
LEFT JOIN datetime_dim pt ON pt.full_datetime = tpep_pickup_datetime
LEFT JOIN datetime_dim dt ON dt.full_datetime = tpep_dropoff_datetime
LEFT JOIN $current_locations pl ON pl.location_id = pulocationid
LEFT JOIN $current_locations dl ON dl.location_id = dolocationid

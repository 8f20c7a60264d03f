-- What a load of the pending months stores, but for the trip ids, which are only unique.
SELECT load_year, load_month,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id, pickup_zone,
       dolocationid AS dropoff_location_id, dropoff_zone,
       vendor_id, payment_type_id, ratecode_id, c.passenger_count, c.trip_distance,
       c.trip_duration_minutes, c.avg_speed_mph, c.tip_amount, c.total_amount, c.is_tipped
FROM $placed_fact_trips
JOIN $conform_fact_types c USING (src_row)
SEMI JOIN $pending_sound_months USING (load_year, load_month)

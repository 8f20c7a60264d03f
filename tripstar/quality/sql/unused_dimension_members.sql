(SELECT 'datetime_dim' AS table_name, datetime_id AS member_key FROM datetime_dim
 EXCEPT SELECT 'datetime_dim', unnest([pickup_datetime_id, dropoff_datetime_id]) FROM trips_fact)
UNION ALL
(SELECT 'location_dim', location_sk FROM location_dim
 EXCEPT SELECT 'location_dim', unnest([pickup_location_sk, dropoff_location_sk]) FROM trips_fact)
UNION ALL
SELECT 'vendor_dim', vendor_id FROM vendor_dim ANTI JOIN trips_fact USING (vendor_id)
UNION ALL
SELECT 'payment_dim', payment_type_id FROM payment_dim ANTI JOIN trips_fact USING (payment_type_id)
UNION ALL
SELECT 'ratecode_dim', ratecode_id FROM ratecode_dim ANTI JOIN trips_fact USING (ratecode_id)

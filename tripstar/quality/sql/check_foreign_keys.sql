WITH members (column_name, member) AS (
    SELECT unnest(['pickup_datetime_id', 'dropoff_datetime_id']), datetime_id FROM datetime_dim
    UNION ALL
    SELECT unnest(['pickup_location_sk', 'dropoff_location_sk']), location_sk FROM location_dim
    UNION ALL SELECT 'vendor_id', vendor_id FROM vendor_dim
    UNION ALL SELECT 'payment_type_id', payment_type_id FROM payment_dim
    UNION ALL SELECT 'ratecode_id', ratecode_id FROM ratecode_dim
), cells AS (
    SELECT * FROM trips_fact UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        pickup_datetime_id, dropoff_datetime_id, pickup_location_sk, dropoff_location_sk,
        vendor_id, payment_type_id, ratecode_id)))
SELECT load_year, load_month, c.column_name, count(*) - count(cell) AS null_keys,
       count(cell) - count(member) AS orphan_facts,
       count(DISTINCT cell) FILTER (member IS NULL) AS orphan_values,
       min(trip_id) FILTER (cell IS NOT NULL AND member IS NULL) AS first_trip_id
FROM cells c LEFT JOIN members m ON m.column_name = c.column_name AND member = cell
GROUP BY ALL

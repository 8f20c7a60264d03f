WITH keys (check_name, parts) AS (
    SELECT 'trips_fact.trip_id', list([trip_id]) FROM trips_fact
    UNION ALL SELECT 'datetime_dim.datetime_id', list([datetime_id]) FROM datetime_dim
    UNION ALL SELECT 'datetime_dim.full_datetime', list([epoch_us(full_datetime)]) FROM datetime_dim
    UNION ALL SELECT 'location_dim.location_sk', list([location_sk]) FROM location_dim
    UNION ALL SELECT 'vendor_dim.vendor_id', list([vendor_id]) FROM vendor_dim
    UNION ALL SELECT 'payment_dim.payment_type_id', list([payment_type_id]) FROM payment_dim
    UNION ALL SELECT 'ratecode_dim.ratecode_id', list([ratecode_id]) FROM ratecode_dim
    UNION ALL SELECT 'etl_metadata.period', list([year, month]) FROM etl_metadata
    UNION ALL SELECT 'location_dim.current', list([location_id]) FROM location_dim WHERE is_current
    UNION ALL
    SELECT 'zone_lookup.location', list([load_year, load_month, locationid]) FROM zone_lookup
), counted AS (
    SELECT check_name, key, count(*) AS copies
    FROM (SELECT check_name, unnest(parts) AS key FROM keys)
    WHERE list_count(key) = len(key)
    GROUP BY ALL)
SELECT check_name, coalesce(sum(copies), 0)::BIGINT AS keyed_rows, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, repeated_keys = 0 AS passed
FROM (SELECT check_name FROM keys) LEFT JOIN counted USING (check_name)
GROUP BY check_name

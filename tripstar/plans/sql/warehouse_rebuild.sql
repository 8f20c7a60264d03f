WITH stored (table_name, rows_before) AS (
    SELECT 'trips_fact', count(*) FROM trips_fact
    UNION ALL SELECT 'datetime_dim', count(*) FROM datetime_dim
    UNION ALL SELECT 'location_dim', count(*) FROM location_dim
    UNION ALL SELECT 'vendor_dim', count(*) FROM vendor_dim
    UNION ALL SELECT 'payment_dim', count(*) FROM payment_dim
    UNION ALL SELECT 'ratecode_dim', count(*) FROM ratecode_dim
    UNION ALL SELECT 'etl_metadata', count(*) FROM etl_metadata)
SELECT table_name, rows_before, count(code) AS rows_after,
       string_agg(code || '=' || description, '|' ORDER BY code) AS seeded
FROM stored LEFT JOIN $standard_codes USING (table_name)
GROUP BY ALL

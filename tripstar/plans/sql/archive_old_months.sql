WITH old AS (SELECT * FROM $ledger_months ORDER BY load_year DESC, load_month DESC OFFSET 3),
moved AS (SELECT * FROM trips_fact SEMI JOIN old USING (load_year, load_month)),
stayed AS (SELECT * FROM trips_fact ANTI JOIN old USING (load_year, load_month)),
moved_times AS (SELECT unnest([pickup_datetime_id, dropoff_datetime_id]) AS datetime_id FROM moved),
keys (store, table_name, key) AS (
    SELECT 'archive', 'trips_fact', trip_id FROM moved
    UNION ALL SELECT 'archive', 'datetime_dim', datetime_id
        FROM datetime_dim SEMI JOIN moved_times USING (datetime_id)
    UNION ALL SELECT 'archive', 'location_dim', location_sk FROM location_dim
        WHERE location_sk IN (SELECT unnest([pickup_location_sk, dropoff_location_sk]) FROM moved)
    UNION ALL SELECT 'archive', 'vendor_dim', vendor_id FROM vendor_dim SEMI JOIN moved USING (vendor_id)
    UNION ALL SELECT 'archive', 'payment_dim', payment_type_id
        FROM payment_dim SEMI JOIN moved USING (payment_type_id)
    UNION ALL SELECT 'archive', 'ratecode_dim', ratecode_id FROM ratecode_dim SEMI JOIN moved USING (ratecode_id)
    UNION ALL SELECT 'archive', 'etl_metadata', load_year * 100 + load_month FROM old
    UNION ALL SELECT 'live', 'trips_fact', trip_id FROM stayed
    UNION ALL SELECT 'live', 'datetime_dim', datetime_id FROM datetime_dim ANTI JOIN (
        SELECT * FROM moved_times EXCEPT SELECT unnest([pickup_datetime_id, dropoff_datetime_id]) FROM stayed
    ) USING (datetime_id)
    UNION ALL SELECT 'live', 'location_dim', location_sk FROM location_dim
    UNION ALL SELECT 'live', 'vendor_dim', vendor_id FROM vendor_dim
    UNION ALL SELECT 'live', 'payment_dim', payment_type_id FROM payment_dim
    UNION ALL SELECT 'live', 'ratecode_dim', ratecode_id FROM ratecode_dim
    UNION ALL SELECT 'live', 'etl_metadata', year * 100 + month FROM etl_metadata
    UNION ALL SELECT store, unnest(['trips_fact', 'datetime_dim', 'location_dim', 'vendor_dim',
                                    'payment_dim', 'ratecode_dim', 'etl_metadata']), NULL
        FROM (VALUES ('live'), ('archive')) stores (store))
SELECT store, table_name, count(key) AS row_count, coalesce(sum(key), 0)::DECIMAL(38, 0) AS key_sum
FROM keys
GROUP BY ALL

WITH months AS (
    SELECT load_year, load_month, count(src_row) AS source_rows, count(trip_id) AS stored_facts,
           max(loaded_at) AS loaded_at
    FROM (SELECT load_year, load_month, src_row FROM trips_raw
          UNION ALL BY NAME SELECT load_year, load_month, trip_id FROM trips_fact
          UNION ALL BY NAME SELECT * FROM $ledger_months)
    GROUP BY ALL)
SELECT *,
       if(loaded_at IS NULL, if(stored_facts > 0, 'stopped', 'pending'),
                             if(stored_facts > 0, 'loaded', 'loaded_empty')) AS state,
       source_rows > 0 AND loaded_at IS NULL AS to_load
FROM months

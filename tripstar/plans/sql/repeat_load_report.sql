SELECT run_number, load_year, load_month,
       CASE WHEN l.loaded_at IS NOT NULL THEN 'skipped' WHEN facts IS NULL THEN 'failed'
            WHEN run_number = 1 THEN 'loaded' ELSE 'skipped' END AS status,
       source_rows,
       if(status = 'loaded', facts, 0) AS facts_written,
       CASE WHEN status <> 'failed'
            THEN coalesce(l.loaded_at, make_date(load_year, load_month, 1) + INTERVAL 1 MONTH)
       END AS loaded_at
FROM (SELECT unnest([1, 2]) AS run_number, load_year, load_month, count(*) AS source_rows
      FROM trips_raw GROUP BY load_year, load_month)
LEFT JOIN $ledger_months l USING (load_year, load_month)
LEFT JOIN $sound_months USING (load_year, load_month)

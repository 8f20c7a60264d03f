SELECT src_row, load_year, load_month,
       (SELECT coalesce(max(trip_id), 0) FROM trips_fact)
           + row_number() OVER (ORDER BY load_year, load_month, src_row) AS trip_id
FROM $fact_trips ANTI JOIN $ledger_months USING (load_year, load_month)

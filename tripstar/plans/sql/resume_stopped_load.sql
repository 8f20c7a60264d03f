WITH loaded AS $pending_sound_months, facts AS (
    SELECT load_year, load_month, total_amount
    FROM trips_fact ANTI JOIN loaded USING (load_year, load_month)
    UNION ALL
    SELECT load_year, load_month, rounded_total
    FROM $fact_trips SEMI JOIN loaded USING (load_year, load_month))
SELECT load_year, load_month, count(*) AS facts, count(*) AS distinct_trip_ids,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       [load_year, load_month] IN (
           SELECT [year, month] FROM etl_metadata UNION SELECT [load_year, load_month] FROM loaded
       ) AS in_ledger
FROM facts
GROUP BY load_year, load_month

SELECT pickup_datetime::DATE AS pickup_date, pickup_location_id AS location_id, count(*) AS trips,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT [load_year, load_month]) AS load_months
FROM $joined_facts SEMI JOIN $ledger_months USING (load_year, load_month)
WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
GROUP BY ALL

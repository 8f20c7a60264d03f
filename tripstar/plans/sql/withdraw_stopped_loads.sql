SELECT load_year, load_month, loaded_at IS NULL AS withdrawn,
       count(trip_id) AS facts_before, if(withdrawn, 0, facts_before) AS facts_after,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue_before,
       if(withdrawn, 0, revenue_before)::DECIMAL(18, 2) AS revenue_after
FROM trips_fact FULL JOIN $ledger_months USING (load_year, load_month)
GROUP BY load_year, load_month, withdrawn

WITH old AS (
    SELECT load_year, load_month, count(trip_id) AS facts, coalesce(sum(total_amount), 0) AS revenue
    FROM trips_fact FULL JOIN $ledger_months USING (load_year, load_month)
    GROUP BY ALL
), new AS (
    SELECT load_year, load_month, facts, coalesce(sum(rounded_total), 0) AS revenue
    FROM $sound_months
    SEMI JOIN $ledger_months USING (load_year, load_month)
    LEFT JOIN $fact_trips USING (load_year, load_month)
    GROUP BY ALL)
SELECT load_year, load_month, new.facts IS NOT NULL AS reloaded,
       old.facts AS facts_before, coalesce(new.facts, old.facts) AS facts_after,
       old.revenue::DECIMAL(18, 2) AS revenue_before,
       coalesce(new.revenue, old.revenue)::DECIMAL(18, 2) AS revenue_after
FROM old LEFT JOIN new USING (load_year, load_month)

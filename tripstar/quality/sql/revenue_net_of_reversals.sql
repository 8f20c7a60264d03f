WITH states AS (
    SELECT load_year, load_month,
           CASE WHEN loaded_at IS NOT NULL THEN 'loaded'
                WHEN facts IS NOT NULL THEN 'pending' ELSE 'would_fail' END AS state
    FROM (SELECT DISTINCT load_year, load_month FROM trips_raw)
    FULL JOIN $ledger_months USING (load_year, load_month)
    LEFT JOIN $sound_months USING (load_year, load_month)
), charges AS (
    SELECT *, row_number() OVER (PARTITION BY trip, amount ORDER BY load_year, load_month) AS turn
    FROM (
        SELECT load_year, load_month, total_amount AS amount,
               vendor_id || ' ' || pickup_datetime || ' ' || dropoff_datetime || ' '
                   || pickup_location_id || ' ' || dropoff_location_id AS trip
        FROM $joined_facts SEMI JOIN $ledger_months USING (load_year, load_month)
        UNION ALL
        SELECT load_year, load_month, rounded_total,
               vendorid || ' ' || tpep_pickup_datetime || ' ' || tpep_dropoff_datetime || ' '
                   || pulocationid || ' ' || dolocationid
        FROM $fact_trips SEMI JOIN $pending_sound_months USING (load_year, load_month))
), reversals AS (
    SELECT vendorid || ' ' || tpep_pickup_datetime || ' ' || tpep_dropoff_datetime || ' '
               || pulocationid || ' ' || dolocationid AS trip,
           -try_cast(total_amount::VARCHAR AS DECIMAL(8, 2)) AS amount,
           row_number() OVER (PARTITION BY trip, amount) AS turn, true AS is_cancelled
    FROM trips_raw WHERE total_amount < 0)
SELECT load_year, load_month, state, count(turn) AS facts, count(is_cancelled) AS cancelled_facts,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(amount) FILTER (is_cancelled), 0)::DECIMAL(18, 2) AS cancelled_revenue,
       coalesce(sum(amount) FILTER (is_cancelled IS NULL), 0)::DECIMAL(18, 2) AS net_revenue
FROM states LEFT JOIN charges USING (load_year, load_month) LEFT JOIN reversals USING (trip, amount, turn)
GROUP BY ALL

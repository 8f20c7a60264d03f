WITH uses AS (
    SELECT location_sk, count(*) AS facts_before,
           count(*) FILTER (loaded_at <= TIMESTAMP '2024-11-15') AS facts_after
    FROM (SELECT unnest(list_distinct([pickup_location_sk, dropoff_location_sk])) AS location_sk, loaded_at
          FROM trips_fact LEFT JOIN $ledger_months USING (load_year, load_month))
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN valid_from > TIMESTAMP '2024-11-15' THEN if(facts_after > 0, 'kept', 'removed')
                   WHEN valid_to > TIMESTAMP '2024-11-15' THEN 'reopened' ELSE 'kept' END AS action
    FROM location_dim LEFT JOIN uses USING (location_sk))
SELECT location_sk, location_id, action, if(action = 'kept', valid_to, NULL) AS valid_to,
       CASE action WHEN 'kept' THEN is_current WHEN 'reopened' THEN true END AS is_current,
       coalesce(facts_before, 0) AS facts_before, coalesce(facts_after, 0) AS facts_after
FROM judged

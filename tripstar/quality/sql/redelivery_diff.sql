WITH stored AS (
    SELECT load_year, load_month, vendor_id, pickup_datetime, dropoff_datetime,
           count(*) AS trips, sum(total_amount) AS total
    FROM $joined_facts GROUP BY ALL
), new AS (
    SELECT load_year, load_month, vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, count(*) AS trips, sum(rounded_total) AS total
    FROM $fact_trips GROUP BY ALL
), compared AS (
    SELECT load_year, load_month, vendor_id, pickup_datetime, dropoff_datetime,
           CASE WHEN stored.trips IS NULL THEN 'added' WHEN new.trips IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           coalesce(stored.trips, 0) AS stored_trips, coalesce(new.trips, 0) AS new_trips,
           coalesce(stored.total, 0)::DECIMAL(18, 2) AS stored_total,
           coalesce(new.total, 0)::DECIMAL(18, 2) AS new_total
    FROM stored FULL JOIN new
        USING (load_year, load_month, vendor_id, pickup_datetime, dropoff_datetime))
SELECT * FROM compared
SEMI JOIN $ledger_months USING (load_year, load_month)
SEMI JOIN (SELECT DISTINCT load_year, load_month FROM trips_raw) USING (load_year, load_month)
WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND (stored_trips <> new_trips OR stored_total <> new_total)

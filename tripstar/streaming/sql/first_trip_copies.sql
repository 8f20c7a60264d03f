-- One row per trip identity. The lowest row is the one kept if all copies come in one batch.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       coalesce(total_amount < 0, false) AS is_reversal, min(src_row) AS src_row
FROM $measured_trips
WHERE vendorid IS NOT NULL AND trip_duration_minutes IS NOT NULL
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL

WITH repaired AS (
    SELECT location_sk, location_id, valid_from,
           lead(valid_from) OVER versions AS valid_to,
           lead(valid_from) OVER versions IS NULL AS is_current,
           d.valid_to AS old_valid_to, d.is_current AS old_is_current
    FROM location_dim d
    WINDOW versions AS (PARTITION BY location_id ORDER BY valid_from, location_sk))
SELECT *,
       (SELECT count(*) FROM trips_fact
        WHERE location_sk IN (pickup_location_sk, dropoff_location_sk)) AS facts
FROM repaired
WHERE valid_to IS DISTINCT FROM old_valid_to OR is_current IS DISTINCT FROM old_is_current

WITH pickups AS (
    SELECT pulocationid AS location_id, tpep_pickup_datetime AS moment,
           moment > lag(moment) OVER (PARTITION BY location_id ORDER BY moment) + INTERVAL 10 MINUTE
               AS after_break
    FROM trips_raw WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY location_id ORDER BY moment) AS spell
    FROM pickups)
SELECT location_id, min(moment) AS first_pickup, max(moment) AS last_pickup, count(*) AS pickups
FROM numbered
GROUP BY location_id, spell

WITH months AS (
    SELECT *, row_number() OVER (ORDER BY load_year, load_month) AS step
    FROM (SELECT DISTINCT load_year, load_month FROM zone_lookup)
), lists AS (
    SELECT step, location_id, [borough, zone, service_zone] AS attributes
    FROM $zone_listings JOIN months USING (load_year, load_month)
), changes AS (
    SELECT step, location_id, old.attributes AS was, new.attributes AS became
    FROM lists new
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM lists) old USING (step, location_id)
    WHERE was IS DISTINCT FROM became)
SELECT load_year, load_month, location_id,
       CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was[2] AS old_zone, became[2] AS new_zone,
       (SELECT count(*) FROM trips_raw t
        WHERE t.load_year = m.load_year AND t.load_month = m.load_month
          AND location_id IN (pulocationid, dolocationid)) AS trips
FROM changes JOIN months m USING (step)
WHERE step > 1

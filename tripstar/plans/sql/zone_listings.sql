-- The winning line of each month and id.
SELECT load_year, load_month, locationid AS location_id, borough, zone, service_zone
FROM zone_lookup
WHERE locationid IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY load_year, load_month, locationid)

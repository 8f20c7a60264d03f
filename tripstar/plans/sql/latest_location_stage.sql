-- The locations used in any month, as the newest zone list has them.
SELECT location_id, coalesce(borough, 'Unknown') AS borough, coalesce(zone, 'Unknown') AS zone,
       coalesce(service_zone, 'Unknown') AS service_zone
FROM (SELECT DISTINCT location_id FROM $location_stage)
LEFT JOIN (
    SELECT * FROM $zone_listings
    WHERE [load_year, load_month] = (SELECT max([load_year, load_month]) FROM zone_lookup)
) USING (location_id)

SELECT load_year, load_month, location_id,
       coalesce(borough, 'Unknown') AS borough, coalesce(zone, 'Unknown') AS zone,
       coalesce(service_zone, 'Unknown') AS service_zone, z.location_id IS NOT NULL AS in_lookup
FROM (SELECT DISTINCT load_year, load_month, unnest([pulocationid, dolocationid]) AS location_id
      FROM $accepted_trips) used
LEFT JOIN $zone_listings z USING (load_year, load_month, location_id)
WHERE used.location_id IS NOT NULL

-- Trips that become facts, with their zones from their own month's list.
SELECT t.*,
       coalesce(p.borough, 'Unknown') AS borough,
       coalesce(p.zone, 'Unknown') AS pickup_zone,
       coalesce(d.zone, 'Unknown') AS dropoff_zone
FROM $fact_trips t
LEFT JOIN $zone_listings p
    ON p.load_year = t.load_year AND p.load_month = t.load_month AND p.location_id = pulocationid
LEFT JOIN $zone_listings d
    ON d.load_year = t.load_year AND d.load_month = t.load_month AND d.location_id = dolocationid

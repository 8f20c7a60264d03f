WITH listings AS (
    SELECT location_id, make_date(load_year, load_month, 1) + INTERVAL 1 MONTH AS valid_from,
           coalesce(borough, 'Unknown') AS borough, coalesce(zone, 'Unknown') AS zone,
           coalesce(service_zone, 'Unknown') AS service_zone
    FROM $zone_listings
), opened AS (
    SELECT * FROM listings
    QUALIFY [borough, zone, service_zone] IS DISTINCT FROM
        lag([borough, zone, service_zone]) OVER (PARTITION BY location_id ORDER BY valid_from))
SELECT *, lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM opened

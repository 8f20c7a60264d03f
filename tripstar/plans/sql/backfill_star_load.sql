WITH months AS (SELECT *, [load_year, load_month] AS period FROM $sound_months),
trips AS (SELECT * FROM $accepted_trips JOIN months USING (load_year, load_month)),
added (kind, period) AS (
    SELECT 'datetime', min(period)
    FROM (SELECT period, unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment FROM trips)
    GROUP BY moment
    UNION ALL
    SELECT 'vendor', min(period) FROM trips GROUP BY vendorid
    UNION ALL
    SELECT 'version', period FROM $location_stage JOIN months USING (load_year, load_month)
    QUALIFY [borough, zone, service_zone] IS DISTINCT FROM
        lag([borough, zone, service_zone]) OVER (PARTITION BY location_id ORDER BY period))
SELECT load_year, load_month, facts,
       count(*) FILTER (kind = 'datetime') AS new_datetimes,
       count(*) FILTER (kind = 'vendor') AS new_vendors,
       count(*) FILTER (kind = 'version') AS new_location_versions
FROM months LEFT JOIN added USING (period)
GROUP BY ALL

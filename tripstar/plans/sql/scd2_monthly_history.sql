WITH opened AS (
    SELECT location_id, borough, zone, service_zone,
           make_date(load_year, load_month, 1) + INTERVAL 1 MONTH AS valid_from
    FROM $location_stage
    QUALIFY [borough, zone, service_zone] IS DISTINCT FROM
        lag([borough, zone, service_zone]) OVER (PARTITION BY location_id ORDER BY valid_from))
SELECT row_number() OVER (ORDER BY valid_from, location_id) AS location_sk, *,
       lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM opened

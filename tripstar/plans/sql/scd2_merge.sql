WITH changes AS (SELECT * FROM $scd2_detect_changes WHERE action <> 'unchanged')
SELECT d.* REPLACE (
    if(current_sk IS NULL, valid_to, TIMESTAMP '2025-05-01') AS valid_to,
    if(current_sk IS NULL, is_current, false) AS is_current)
FROM location_dim d LEFT JOIN changes ON current_sk = location_sk
UNION ALL
SELECT (SELECT coalesce(max(location_sk), 0) FROM location_dim)
           + row_number() OVER (ORDER BY location_id),
       location_id, borough, zone, service_zone, TIMESTAMP '2025-05-01', NULL, true
FROM $latest_location_stage SEMI JOIN changes USING (location_id)

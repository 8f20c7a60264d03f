SELECT location_id, current_sk,
       CASE WHEN current_sk IS NULL THEN 'new' WHEN differing = '' THEN 'unchanged'
            ELSE 'changed' END AS action,
       if(current_sk IS NULL, '', differing) AS changed_columns
FROM (
    SELECT location_id, c.location_sk AS current_sk,
           concat_ws(',',
               if(s.borough IS DISTINCT FROM c.borough, 'borough', NULL),
               if(s.zone IS DISTINCT FROM c.zone, 'zone', NULL),
               if(s.service_zone IS DISTINCT FROM c.service_zone, 'service_zone', NULL)
           ) AS differing
    FROM $latest_location_stage s LEFT JOIN $current_locations c USING (location_id))

SELECT trip_id, pickup_location_sk AS loaded_sk, location_sk AS as_of_sk, zone AS as_of_zone,
       CASE WHEN location_sk IS NULL THEN 'none' WHEN location_sk = pickup_location_sk THEN 'same'
            ELSE 'different' END AS binding
FROM $joined_facts LEFT JOIN location_dim
    ON location_id = pickup_location_id
   AND valid_from <= pickup_datetime AND pickup_datetime < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY location_sk DESC) = 1

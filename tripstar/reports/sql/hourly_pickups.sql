SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start,
       count(*) AS pickups
FROM $joined_facts
WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL

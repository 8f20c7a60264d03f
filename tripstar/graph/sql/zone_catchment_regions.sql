WITH RECURSIVE links AS (
    SELECT pickup_location_id AS source, dropoff_location_id AS target, count(*) AS trips
    FROM $routed_facts GROUP BY ALL
), main AS (
    SELECT source, first(target ORDER BY trips DESC, target) AS target
    FROM links WHERE source <> target GROUP BY source
), joins AS (SELECT source, target FROM main UNION SELECT target, source FROM main
), reached (location_id, other) AS (
    SELECT node, node FROM (SELECT unnest([source, target]) AS node FROM links)
    UNION
    SELECT location_id, target FROM reached JOIN joins ON source = other)
SELECT location_id, target AS main_destination_id, min(other) AS region_id, count(*) AS region_size
FROM reached LEFT JOIN main ON source = location_id
GROUP BY ALL

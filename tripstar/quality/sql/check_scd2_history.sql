WITH versions AS (
    SELECT *,
           lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from, location_sk)
               AS next_from,
           count(*) FILTER (is_current) OVER (PARTITION BY location_id) AS currents
    FROM location_dim
), problems AS (
    SELECT *, 'reversed' AS problem FROM versions WHERE valid_to < valid_from
    UNION ALL SELECT *, 'empty' FROM versions WHERE valid_to = valid_from
    UNION ALL SELECT *, 'gap' FROM versions WHERE valid_to < next_from
    UNION ALL SELECT *, 'overlap' FROM versions WHERE coalesce(valid_to, 'infinity') > next_from
    UNION ALL SELECT *, 'flag' FROM versions WHERE is_current IS DISTINCT FROM (valid_to IS NULL)
    UNION ALL SELECT *, 'many_current' FROM versions WHERE is_current AND currents > 1
    UNION ALL SELECT *, 'no_current' FROM versions WHERE next_from IS NULL AND currents = 0)
SELECT location_sk, problem, location_id,
       (SELECT count(*) FROM trips_fact
        WHERE location_sk IN (pickup_location_sk, dropoff_location_sk)) AS facts
FROM problems

SELECT pulocationid, dolocationid, count(*) AS trips_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips_raw
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY trips_estimate >= 0.0015::DOUBLE * total_trips

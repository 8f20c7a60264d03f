WITH hourly AS $hourly_pickups, usual AS (
    SELECT location_id, hour_start + to_days(shift) AS hour_start, sum(pickups) / 4 AS mean
    FROM (SELECT *, unnest([-14, -7, 7, 14]) AS shift FROM hourly)
    GROUP BY 1, 2
), compared AS (
    SELECT location_id, hour_start, pickups, coalesce(mean, 0) AS baseline,
           pickups - baseline AS excess
    FROM hourly LEFT JOIN usual USING (location_id, hour_start))
SELECT location_id,
       (row_number() OVER (PARTITION BY location_id ORDER BY excess DESC, hour_start))::INT
           AS spike_rank,
       hour_start, pickups, baseline, excess
FROM compared
WHERE excess > 0
QUALIFY spike_rank <= 3

WITH monthly AS (
    SELECT load_year, load_month, pickup_location_id AS location_id, count(*) AS trips,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM $joined_facts WHERE pickup_location_id IS NOT NULL GROUP BY ALL)
SELECT m.*,
       (rank() OVER (PARTITION BY m.load_year, m.load_month ORDER BY m.revenue DESC))::INT
           AS revenue_rank,
       m.trips / sum(m.trips) OVER (PARTITION BY m.load_year, m.load_month) AS trip_share,
       coalesce(p.trips, 0) AS previous_trips,
       (m.trips - p.trips) / p.trips AS growth
FROM monthly m LEFT JOIN monthly p
    ON p.location_id = m.location_id
   AND p.load_year * 12 + p.load_month + 1 = m.load_year * 12 + m.load_month

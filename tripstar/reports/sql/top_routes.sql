SELECT load_year, load_month,
       (row_number() OVER (
           PARTITION BY load_year, load_month
           ORDER BY trips DESC, revenue DESC, pickup_location_id, dropoff_location_id
       ))::INT AS route_rank,
       pickup_location_id, dropoff_location_id, trips, revenue
FROM (SELECT load_year, load_month, pickup_location_id, dropoff_location_id, count(*) AS trips,
             coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
      FROM $routed_facts GROUP BY ALL)
QUALIFY route_rank <= 10

SELECT load_year, load_month, vendor_id, coalesce(min(vendor_name), 'Unknown') AS vendor_name,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY load_year, load_month) AS market_share,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       count(*) FILTER (store_and_fwd_flag = 'Y') AS forwarded,
       count(*) FILTER (avg_speed_mph >= 120) AS speed_capped,
       count(*) FILTER (passenger_count = 0) AS no_passengers
FROM trips_fact LEFT JOIN vendor_dim USING (vendor_id)
GROUP BY load_year, load_month, vendor_id

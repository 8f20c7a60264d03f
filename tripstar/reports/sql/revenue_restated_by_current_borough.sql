SELECT load_year, load_month, coalesce(pickup_borough, 'Unknown') AS loaded_borough,
       coalesce(borough, 'Unknown') AS current_borough, count(*) AS trips,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM $joined_facts LEFT JOIN $current_locations ON location_id = pickup_location_id
GROUP BY ALL

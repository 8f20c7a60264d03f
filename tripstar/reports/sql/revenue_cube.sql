SELECT grouping(pickup_borough, time_of_day, payment_type_id)::INT AS rolled_up,
       pickup_borough AS borough, time_of_day, payment_type_id, count(*) AS trips,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM $joined_facts
GROUP BY CUBE (pickup_borough, time_of_day, payment_type_id)
HAVING count(*) > 0

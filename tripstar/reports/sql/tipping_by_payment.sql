SELECT payment_type_id, is_weekend, time_of_day, payment_description, count(*) AS trips,
       count(*) FILTER (is_tipped) AS tipped_trips,
       count(*) FILTER (is_tipped) / count(*) AS tipped_share,
       coalesce(sum(tip_amount), 0)::DECIMAL(18, 2) AS tips,
       (sum(tip_amount) FILTER (fare_amount > 0))::DOUBLE
           / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
FROM $joined_facts LEFT JOIN payment_dim USING (payment_type_id)
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL

SELECT load_year, load_month, ratecode_id, charge, rate_description,
       count(*) FILTER (paid <> 0) AS charged_trips, count(*) - count(paid) AS missing_trips,
       coalesce(sum(paid), 0)::DECIMAL(18, 2) AS amount
FROM (SELECT * FROM trips_fact UNPIVOT INCLUDE NULLS (paid FOR charge IN (
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee, cbd_congestion_fee)))
LEFT JOIN ratecode_dim USING (ratecode_id)
GROUP BY ALL

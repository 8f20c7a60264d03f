SELECT min(src_row) AS first_src_row, max(src_row) AS last_src_row, count(*) AS copies,
       count(DISTINCT [load_year, load_month]) AS months
FROM $measured_trips
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
         airport_fee, cbd_congestion_fee, total_amount
HAVING count(*) > 1

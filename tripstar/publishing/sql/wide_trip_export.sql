SELECT trip_id, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       pickup_datetime, dropoff_datetime, pickup_borough, pickup_zone, dropoff_borough,
       dropoff_zone, vendor_name, payment_description, rate_description, total_amount
FROM $joined_facts
SEMI JOIN $ledger_months USING (load_year, load_month)
LEFT JOIN vendor_dim USING (vendor_id)
LEFT JOIN payment_dim USING (payment_type_id)
LEFT JOIN ratecode_dim USING (ratecode_id)

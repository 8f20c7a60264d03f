SELECT src_row, vendorid AS vendor_id, payment_type AS payment_type_id, ratecodeid AS ratecode_id,
       try_cast(coalesce(passenger_count, 1) AS SMALLINT) AS passenger_count,
       trip_distance::VARCHAR::DECIMAL(6, 2) AS trip_distance,
       trip_duration_minutes::VARCHAR::DECIMAL(6, 2) AS trip_duration_minutes,
       avg_speed_mph::VARCHAR::DECIMAL(6, 2) AS avg_speed_mph,
       try_cast(fare_amount::VARCHAR AS DECIMAL(8, 2)) AS fare_amount,
       try_cast(extra::VARCHAR AS DECIMAL(8, 2)) AS extra,
       try_cast(mta_tax::VARCHAR AS DECIMAL(8, 2)) AS mta_tax,
       try_cast(tip_amount::VARCHAR AS DECIMAL(8, 2)) AS tip_amount,
       try_cast(tolls_amount::VARCHAR AS DECIMAL(8, 2)) AS tolls_amount,
       try_cast(improvement_surcharge::VARCHAR AS DECIMAL(8, 2)) AS improvement_surcharge,
       try_cast(ifnull(congestion_surcharge, 0)::VARCHAR AS DECIMAL(8, 2)) AS congestion_surcharge,
       try_cast(ifnull(airport_fee, 0)::VARCHAR AS DECIMAL(8, 2)) AS airport_fee,
       try_cast(cbd_congestion_fee::VARCHAR AS DECIMAL(8, 2)) AS cbd_congestion_fee,
       rounded_total AS total_amount,
       is_tipped,
       if(length(store_and_fwd_flag) > 1, NULL, ifnull(store_and_fwd_flag, 'N'))
           AS store_and_fwd_flag,
       src_row NOT IN (SELECT src_row FROM $check_value_fit) AS fits
FROM $fact_trips

SELECT src_row,
       coalesce(t.passenger_count, 1) AS passenger_count,
       coalesce(t.congestion_surcharge, 0) AS congestion_surcharge,
       coalesce(t.airport_fee, 0) AS airport_fee,
       coalesce(t.store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       cbd_congestion_fee,
       (t.passenger_count IS NULL)::INT + (t.congestion_surcharge IS NULL)::INT
           + (t.airport_fee IS NULL)::INT + (t.store_and_fwd_flag IS NULL)::INT AS filled
FROM $measured_trips t

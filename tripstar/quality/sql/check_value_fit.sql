SELECT src_row, column_name, load_year, load_month,
       CASE column_name WHEN 'passenger_count' THEN 'smallint'
            WHEN 'trip_distance' THEN 'decimal(6,2)' ELSE 'decimal(8,2)' END AS target_type
FROM $raw_numbers
WHERE NOT isnan(cell)
  AND CASE column_name WHEN 'passenger_count' THEN cell NOT BETWEEN -32768 AND 32767
           WHEN 'trip_distance' THEN abs(cell) >= 9999.995 ELSE abs(cell) >= 999999.995 END
UNION ALL
SELECT src_row, 'store_and_fwd_flag', load_year, load_month, 'char(1)'
FROM trips_raw
WHERE length(store_and_fwd_flag) > 1

-- One row per numeric cell of the raw trips.
SELECT src_row, load_year, load_month, column_name, cell
FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM trips_raw)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee, total_amount))

SELECT src_row, pickup_zone, coalesce(passenger_count, 1) AS passenger_count,
       trip_duration_minutes, avg_speed_mph, is_tipped
FROM $placed_fact_trips

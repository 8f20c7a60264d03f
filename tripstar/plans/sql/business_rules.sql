SELECT src_row, trip_distance, trip_duration_minutes, avg_speed_mph, total_amount
FROM $believable_trips

SELECT src_row, trip_duration_minutes, avg_speed_mph, is_tipped FROM $measured_trips

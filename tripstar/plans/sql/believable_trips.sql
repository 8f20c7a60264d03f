-- Trips within the caps and duration limits, and without negative amounts.
SELECT * FROM $measured_trips
WHERE trip_distance <= 1000
  AND trip_duration_minutes BETWEEN 1 AND 300
  AND fare_amount BETWEEN 0 AND 10000 AND total_amount BETWEEN 0 AND 10000
  AND tip_amount >= 0 AND tolls_amount >= 0 AND extra >= 0

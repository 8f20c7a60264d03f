-- Trips that pass every cleaning rule. A cast through text rounds a double as it is printed.
SELECT *, total_amount::VARCHAR::DECIMAL(8, 2) AS rounded_total
FROM $believable_trips
WHERE trip_distance > 0

WITH trips AS (
    SELECT * FROM $routed_facts
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
), pickups AS (
    SELECT vendor_id, pickup_location_id, pickup_datetime, min(trip_id) AS trip_id
    FROM trips GROUP BY ALL)
SELECT t.trip_id, n.trip_id AS next_trip_id,
       (epoch_us(n.pickup_datetime) - epoch_us(t.dropoff_datetime)) / 1e6 AS wait_seconds
FROM trips t ASOF LEFT JOIN pickups n
    ON n.vendor_id = t.vendor_id AND n.pickup_location_id = t.dropoff_location_id
   AND n.pickup_datetime > t.dropoff_datetime

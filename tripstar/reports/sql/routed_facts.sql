-- Stored facts whose two locations resolve.
SELECT * FROM $joined_facts
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL

WITH fares AS (
    SELECT trip_id, ratecode_id, floor(trip_distance)::INT AS whole_miles, fare_amount
    FROM trips_fact WHERE fare_amount IS NOT NULL
), quartiles AS (
    SELECT ratecode_id, whole_miles,
           list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1,
           list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM fares GROUP BY ratecode_id, whole_miles HAVING count(*) >= 8)
SELECT fares.*, q1, q3, if(fare_amount > q3, 'high', 'low') AS side
FROM fares JOIN quartiles USING (ratecode_id, whole_miles)
WHERE fare_amount NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)

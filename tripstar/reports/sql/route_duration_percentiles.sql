SELECT pickup_location_id, dropoff_location_id, len(minutes) AS trips,
       minutes[(50 * trips + 99) // 100] AS p50_minutes,
       minutes[(90 * trips + 99) // 100] AS p90_minutes,
       minutes[(95 * trips + 99) // 100] AS p95_minutes,
       (p95_minutes - p50_minutes)::DECIMAL(8, 2) AS buffer_minutes
FROM (SELECT pickup_location_id, dropoff_location_id,
             list_sort(list(trip_duration_minutes)) AS minutes
      FROM $routed_facts WHERE trip_duration_minutes IS NOT NULL GROUP BY ALL)

WITH judged AS (
    SELECT load_year, load_month, [holds IS NOT TRUE FOR holds IN [
        trip_distance > 0,
        trip_duration_minutes > 0,
        trip_distance <= 1000 AND fare_amount <= 10000 AND total_amount <= 10000,
        trip_duration_minutes BETWEEN 1 AND 300,
        fare_amount >= 0 AND total_amount >= 0 AND tip_amount >= 0 AND tolls_amount >= 0
            AND extra >= 0,
        ratecodeid BETWEEN 1 AND 6]] AS failures
    FROM $measured_trips)
SELECT load_year, load_month, rule, count(*) AS source_rows, count(*) FILTER (fails) AS failing,
       count(*) FILTER (fails AND list_sum(failures::INT[]) = 1) AS failing_no_other
FROM (SELECT *, unnest(failures) AS fails,
             unnest(['distance_positive', 'time_order', 'caps', 'duration', 'non_negative',
                     'ratecode']) AS rule
      FROM judged)
GROUP BY ALL

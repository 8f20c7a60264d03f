WITH stored AS (
    SELECT measure, cell::DOUBLE AS cell
    FROM (SELECT trip_distance::DECIMAL(8, 2) AS trip_distance, fare_amount, tip_amount,
                 total_amount FROM trips_fact)
    UNPIVOT (cell FOR measure IN (trip_distance, fare_amount, tip_amount, total_amount))
), incoming AS (
    SELECT load_year, load_month, measure, cell FROM $accepted_trips
    UNPIVOT (cell FOR measure IN (trip_distance, fare_amount, tip_amount, total_amount))
), deciles AS (
    SELECT measure, [cells[(k * len(cells) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT measure, list_sort(list(cell)) AS cells FROM stored GROUP BY ALL)
), bins AS (SELECT *, unnest(range(10)) AS bin FROM deciles
), old AS (
    SELECT measure, bin,
           (count(*) FILTER (len([e FOR e IN edges IF e < cell]) = bin) + 1) / (count(*) + 10) AS q
    FROM stored JOIN bins USING (measure) GROUP BY measure, bin
), new AS (
    SELECT load_year, load_month, measure, bin, count(*) AS trips,
           (count(*) FILTER (len([e FOR e IN edges IF e < cell]) = bin) + 1) / (count(*) + 10) AS p
    FROM incoming JOIN bins USING (measure) GROUP BY load_year, load_month, measure, bin)
SELECT load_year, load_month, measure, trips, sum((p - q) * ln(p / q)) AS psi
FROM new JOIN old USING (measure, bin)
GROUP BY ALL

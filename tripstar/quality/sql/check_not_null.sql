WITH cells AS (
    SELECT 'trips_raw' AS table_name, load_year, load_month, column_name, src_row AS id, cell
    FROM $accepted_trips UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (vendorid, pulocationid, dolocationid))
    UNION ALL
    SELECT 'trips_fact', load_year, load_month, column_name, trip_id, cell
    FROM trips_fact UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        pickup_datetime_id, dropoff_datetime_id, pickup_location_sk, dropoff_location_sk)))
SELECT table_name, load_year, load_month, column_name, count(*) AS checked,
       count(*) - count(cell) AS violations, min(id) FILTER (cell IS NULL) AS first_id
FROM cells
GROUP BY ALL

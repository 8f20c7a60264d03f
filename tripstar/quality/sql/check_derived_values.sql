WITH facts AS (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 60 AS minutes,
           [least(greatest(speed, 0), 120)
            FOR speed IN [(trip_distance::DOUBLE + error) / nullif(minutes / 60, 0)
                          FOR error IN [-0.005001, 0.005001]]
            IF speed IS NOT NULL] AS speeds
    FROM $joined_facts
), cells AS (
    SELECT 'datetime_dim' AS table_name, datetime_id AS id, unnest([
        ('minute', minute IS NULL, minute = minute(full_datetime)),
        ('hour', hour IS NULL, hour = hour(full_datetime)),
        ('day', day IS NULL, day = day(full_datetime)),
        ('month', month IS NULL, month = month(full_datetime)),
        ('year', year IS NULL, year = year(full_datetime)),
        ('weekday', weekday IS NULL, weekday = isodow(full_datetime) - 1),
        ('weekday_name', weekday_name IS NULL, weekday_name = dayname(full_datetime)),
        ('is_weekend', is_weekend IS NULL, is_weekend = (isodow(full_datetime) > 5)),
        ('time_of_day', d.time_of_day IS NULL, d.time_of_day = p.time_of_day)]) AS cell
    FROM datetime_dim d JOIN $day_parts p ON hour_of_day = hour(full_datetime)
    UNION ALL
    SELECT 'trips_fact', trip_id, unnest([
        ('trip_duration_minutes', trip_duration_minutes IS NULL,
         abs(trip_duration_minutes - minutes) <= 0.005001),
        ('avg_speed_mph', avg_speed_mph IS NULL,
         avg_speed_mph BETWEEN speeds[1] - 0.005001 AND speeds[2] + 0.005001),
        ('is_tipped', is_tipped IS NULL, is_tipped = (nullif(tip_amount, 0) > 0))])
    FROM facts)
SELECT table_name, cell[1] AS column_name, count(*) FILTER (cell[2]) AS missing,
       count(cell[3]) AS checked, count(*) FILTER (NOT cell[3]) AS wrong,
       min(id) FILTER (NOT cell[3]) AS first_id
FROM cells
GROUP BY ALL

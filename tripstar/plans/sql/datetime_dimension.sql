SELECT row_number() OVER (ORDER BY moment) AS datetime_id, moment AS full_datetime,
       minute(moment)::SMALLINT AS minute, hour(moment)::SMALLINT AS hour,
       day(moment)::SMALLINT AS day, month(moment)::SMALLINT AS month,
       year(moment)::SMALLINT AS year, (isodow(moment) - 1)::SMALLINT AS weekday,
       dayname(moment) AS weekday_name, isodow(moment) > 5 AS is_weekend, time_of_day
FROM (SELECT tpep_pickup_datetime AS moment FROM trips_raw
      UNION SELECT tpep_dropoff_datetime FROM trips_raw)
JOIN $day_parts ON hour_of_day = hour(moment)

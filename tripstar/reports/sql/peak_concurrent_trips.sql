WITH trips AS (SELECT * FROM $joined_facts WHERE dropoff_datetime > pickup_datetime),
starts AS (SELECT pickup_datetime, count(*) OVER (ORDER BY pickup_datetime) AS begun FROM trips),
ends AS (
    SELECT DISTINCT dropoff_datetime, count(*) OVER (ORDER BY dropoff_datetime) AS ended FROM trips
), loads AS (
    SELECT pickup_datetime, begun - coalesce(ended, 0) AS under_way
    FROM starts ASOF LEFT JOIN ends ON pickup_datetime >= dropoff_datetime)
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips_started,
       max(under_way) AS peak_trips,
       first(pickup_datetime ORDER BY under_way DESC, pickup_datetime) AS peak_at
FROM loads
GROUP BY ALL

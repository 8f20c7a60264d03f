WITH hourly AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (flow < 0) AS departures, count(*) FILTER (flow > 0) AS arrivals,
           sum(flow)::BIGINT AS net_flow
    FROM (SELECT unnest([pickup_location_id, dropoff_location_id]) AS location_id,
                 unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([-1, 1]) AS flow
          FROM $joined_facts)
    WHERE location_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL)
SELECT *,
       (sum(net_flow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS day_balance
FROM hourly

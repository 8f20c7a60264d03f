WITH days AS (
    SELECT coalesce(pickup_borough, 'Unknown') AS borough, pickup_datetime::DATE AS pickup_date,
           count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM $joined_facts WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT d.borough, d.pickup_date, d.trips, d.revenue,
       (sum(e.revenue) FILTER (d.pickup_date - e.pickup_date < 7))::DECIMAL(18, 2) AS revenue_7d,
       (sum(e.revenue) FILTER (last_day(e.pickup_date) = last_day(d.pickup_date)))::DECIMAL(18, 2)
           AS revenue_month_to_date,
       (d.revenue - sum(if(d.pickup_date - e.pickup_date = 7, e.revenue, 0)))::DECIMAL(18, 2)
           AS change_from_last_week
FROM days d JOIN days e ON e.borough = d.borough AND e.pickup_date <= d.pickup_date
GROUP BY d.borough, d.pickup_date, d.trips, d.revenue

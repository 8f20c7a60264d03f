SELECT load_year, load_month, vendor_id, count(*) AS facts,
       count(*) FILTER (gap <> 0) AS mismatched,
       count(*) FILTER (gap <> 0 AND gap = -congestion_surcharge) AS surcharge_omitted,
       sum(gap)::DECIMAL(18, 2) AS net_gap, sum(abs(gap))::DECIMAL(18, 2) AS absolute_gap
FROM (SELECT *, total_amount - list_sum([
          0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
          congestion_surcharge, airport_fee, cbd_congestion_fee]) AS gap
      FROM trips_fact WHERE total_amount IS NOT NULL)
GROUP BY ALL

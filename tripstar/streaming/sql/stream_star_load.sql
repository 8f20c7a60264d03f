SELECT load_year, load_month, borough, count(*) AS facts,
       sum(rounded_total)::DECIMAL(18, 2) AS revenue
FROM $placed_fact_trips SEMI JOIN $pending_sound_months USING (load_year, load_month)
GROUP BY ALL

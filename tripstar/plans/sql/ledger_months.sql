SELECT DISTINCT year AS load_year, month AS load_month, loaded_at FROM etl_metadata

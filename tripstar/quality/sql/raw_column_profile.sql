SELECT load_year, load_month, column_name, count(*) AS row_count,
       count(*) - count(cell) AS null_count, count(cell) - count(number) AS nan_count,
       count(*) FILTER (number < 0) AS negative_count, count(*) FILTER (number = 0) AS zero_count,
       count(DISTINCT number) AS distinct_count, min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, if(isnan(cell), NULL, cell) AS number FROM $raw_numbers)
GROUP BY ALL

SELECT hour_of_day,
       CASE WHEN hour_of_day BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour_of_day BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour_of_day BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night'
       END AS time_of_day
FROM range(24) hours (hour_of_day)

-- Accepted trips with a known rate code.
SELECT * FROM $accepted_trips WHERE ratecodeid BETWEEN 1 AND 6

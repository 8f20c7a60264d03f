-- The delivered months that pass validation, with their number of facts.
SELECT load_year, load_month, count(*) FILTER (outcome = 'loaded') AS facts
FROM $trip_outcomes
GROUP BY ALL
HAVING NOT bool_or(outcome IN ('missing_key', 'bad_payment', 'overflow'))

-- What a load does with each raw row.
SELECT src_row, load_year, load_month,
       CASE WHEN src_row NOT IN (SELECT src_row FROM $accepted_trips) THEN 'rejected'
            WHEN vendorid IS NULL OR pulocationid IS NULL OR dolocationid IS NULL THEN 'missing_key'
            WHEN ratecodeid IS NULL OR ratecodeid NOT BETWEEN 1 AND 6 THEN 'bad_ratecode'
            WHEN payment_type NOT BETWEEN 0 AND 6 THEN 'bad_payment'
            WHEN src_row IN (SELECT src_row FROM $check_value_fit) THEN 'overflow'
            ELSE 'loaded'
       END AS outcome
FROM trips_raw

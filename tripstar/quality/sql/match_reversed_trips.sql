WITH entries AS (
    SELECT *, abs(total_amount) AS amount, load_year * 12 + load_month AS file_month,
           row_number() OVER (
               PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                            dolocationid, total_amount
               ORDER BY src_row) AS turn
    FROM $measured_trips)
SELECT r.src_row, r.total_amount, c.src_row AS charge_src_row,
       r.file_month - c.file_month AS months_apart
FROM (SELECT * FROM entries WHERE total_amount < 0) r
LEFT JOIN (SELECT * FROM entries WHERE total_amount > 0) c USING (
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount, turn)

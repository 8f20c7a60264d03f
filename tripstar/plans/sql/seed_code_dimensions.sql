WITH stored (table_name, code, description) AS (
    SELECT 'payment_dim', * FROM payment_dim UNION ALL SELECT 'ratecode_dim', * FROM ratecode_dim)
SELECT *, false AS inserted FROM stored
UNION ALL
SELECT *, true FROM $standard_codes ANTI JOIN stored USING (table_name, code)

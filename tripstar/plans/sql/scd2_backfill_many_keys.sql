WITH winners AS (
    SELECT * FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    QUALIFY o_orderkey = max(o_orderkey) OVER (PARTITION BY o_custkey, o_orderdate)
), opened AS (
    SELECT * FROM winners
    WINDOW entries AS (PARTITION BY o_custkey ORDER BY o_orderdate)
    QUALIFY row_number() OVER entries = 1
         OR o_orderstatus IS DISTINCT FROM lag(o_orderstatus) OVER entries
         OR o_orderpriority IS DISTINCT FROM lag(o_orderpriority) OVER entries)
SELECT o_custkey, (row_number() OVER versions)::INT AS version_number,
       o_orderstatus, o_orderpriority, o_orderdate AS valid_from,
       lead(o_orderdate) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM opened
WINDOW versions AS (PARTITION BY o_custkey ORDER BY o_orderdate)

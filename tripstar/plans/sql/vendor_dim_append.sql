SELECT vendor_id, vendor_name, false AS inserted FROM vendor_dim
UNION ALL
SELECT DISTINCT vendorid,
       CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone'
            ELSE 'Unknown' END,
       true
FROM $accepted_trips ANTI JOIN vendor_dim ON vendor_id = vendorid
WHERE vendorid IS NOT NULL

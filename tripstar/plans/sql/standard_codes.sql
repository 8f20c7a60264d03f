SELECT 'payment_dim' AS table_name, unnest(range(0, 7)) AS code,
       unnest(['Flex Fare trip', 'Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown',
               'Voided trip']) AS description
UNION ALL
SELECT 'ratecode_dim', unnest(range(1, 7)),
       unnest(['Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare',
               'Group ride'])

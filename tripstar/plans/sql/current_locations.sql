SELECT * FROM location_dim
WHERE is_current
QUALIFY location_sk = max(location_sk) OVER (PARTITION BY location_id)

SELECT pub_key, assigned_area, area, updated_at, n_updates
FROM corrected
JOIN (SELECT pub_key, count(DISTINCT update_id) AS n_updates FROM area_updates GROUP BY pub_key)
USING (pub_key)

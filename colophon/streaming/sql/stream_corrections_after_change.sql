SELECT DISTINCT change_id, update_id, c.pub_key, coalesce(v.area, 'UNKNOWN') AS assigned_area,
       u.area AS corrected_area, u.area IS DISTINCT FROM coalesce(v.area, 'UNKNOWN') AS overruled
FROM usable_changes c
JOIN area_updates u ON u.pub_key = c.pub_key
LEFT JOIN venue_areas v ON v.venue = c.venue
WHERE kind = 'inproceedings' AND change_type <> 'delete'
  AND epoch_us(updated_at) - epoch_us(changed_at) BETWEEN 0 AND 168 * 3600000000

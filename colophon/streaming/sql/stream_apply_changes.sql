SELECT kind, pub_key, title, authors, c.venue, year,
       CASE WHEN kind = 'inproceedings' THEN coalesce(v.area, 'UNKNOWN') END AS area, change_id
FROM winning_changes c LEFT JOIN venue_areas v ON v.venue = c.venue
WHERE change_type <> 'delete'

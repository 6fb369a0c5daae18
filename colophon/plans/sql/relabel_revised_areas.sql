SELECT pub_key, booktitle, l.area AS old_area, coalesce(r.area, 'UNKNOWN') AS new_area
FROM labelled l LEFT JOIN revised_areas r ON r.venue = l.booktitle
WHERE old_area <> new_area

SELECT pub_key, title, authors, booktitle, year, area, updated_at IS NOT NULL AS updated
FROM corrected

SELECT change_id, nullif(title, '') AS title, nullif(venue, '') AS venue, nullif(year, '') AS year
FROM paper_changes

SELECT kind, pub_key, stored.year AS year_text, papers.year
FROM stored JOIN papers USING (kind, pub_key)

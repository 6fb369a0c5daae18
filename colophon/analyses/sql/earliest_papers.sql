SELECT kind, pub_key, venue, year
FROM papers
WHERE year >= 1950
ORDER BY year, kind, pub_key
LIMIT 22

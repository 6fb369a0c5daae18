SELECT coalesce(v.area, 'UNKNOWN') AS area,
       try_cast(year AS INTEGER) - try_cast(year AS INTEGER) % 10 AS decade, count(*) AS n_papers
FROM merged m LEFT JOIN venue_areas v ON v.venue = m.venue
WHERE kind = 'inproceedings' AND regexp_full_match(year, '\s*[+-]?[0-9]+\s*') AND decade IS NOT NULL
GROUP BY ALL

SELECT area, author, n_papers, rank() OVER (PARTITION BY area ORDER BY n_papers DESC) AS place
FROM (SELECT DISTINCT area, author FROM credits WHERE area <> 'UNKNOWN')
JOIN (SELECT author, count(*) FILTER (year >= 2000) AS n_papers FROM credits GROUP BY author)
USING (author)

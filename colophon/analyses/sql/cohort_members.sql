SELECT author, coalesce(n_recent, 0) AS n_papers
FROM (SELECT DISTINCT author FROM credits WHERE area = 'Database')
LEFT JOIN (SELECT author, count(*) AS n_recent FROM credits WHERE year >= 2000 GROUP BY author)
USING (author)

SELECT author, count(*) FILTER (year >= 2000) AS n_papers
FROM credits
WHERE author IN (SELECT author FROM credits WHERE area = 'Database')
GROUP BY author
ORDER BY n_papers DESC, author
LIMIT 5

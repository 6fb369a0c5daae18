SELECT author, count(*) AS n_papers
FROM credits
GROUP BY author
ORDER BY n_papers DESC, author
LIMIT 20

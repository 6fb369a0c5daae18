SELECT author, coauthor, decade, count(*) AS n_papers
FROM coauthors
WHERE decade IS NOT NULL
GROUP BY author, coauthor, decade

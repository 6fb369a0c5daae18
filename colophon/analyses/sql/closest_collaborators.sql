SELECT author,
       row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, coauthor)::INTEGER AS place,
       coauthor, count(*) AS n_papers, min(year) AS first_year, max(year) AS last_year
FROM coauthors
GROUP BY author, coauthor
QUALIFY place <= 3

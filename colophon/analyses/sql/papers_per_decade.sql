SELECT kind, decade, count(*) AS n_papers
FROM papers
WHERE year >= 1950
GROUP BY kind, decade
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY decade) <= 7

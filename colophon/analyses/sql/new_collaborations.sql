WITH active AS (
    SELECT year, year::BIGINT - lag(year) OVER (PARTITION BY author, coauthor ORDER BY year) AS gap
    FROM (SELECT DISTINCT author, coauthor, year FROM coauthors)
    WHERE author < coauthor AND year IS NOT NULL
)
SELECT year, count(*) AS n_pairs, count(*) FILTER (gap IS NULL) AS n_new,
       count(*) FILTER (gap = 1) AS n_continued, count(*) FILTER (gap > 1) AS n_resumed
FROM active
GROUP BY year

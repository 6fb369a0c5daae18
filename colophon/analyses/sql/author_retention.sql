WITH debuts AS (
    SELECT author, min(decade) AS first_decade FROM credits WHERE decade IS NOT NULL GROUP BY author
),
generations AS (SELECT first_decade, count(*) AS n_newcomers FROM debuts GROUP BY first_decade)
SELECT first_decade, decade, count(DISTINCT author) AS n_authors,
       count(DISTINCT author) / n_newcomers AS retention
FROM credits JOIN debuts USING (author) JOIN generations USING (first_decade)
WHERE decade IS NOT NULL
GROUP BY first_decade, decade, n_newcomers

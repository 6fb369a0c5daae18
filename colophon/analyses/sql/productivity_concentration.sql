WITH ranked AS (
    SELECT area, decade, count(*) AS x,
           row_number() OVER (PARTITION BY area, decade ORDER BY count(*) DESC) AS place,
           count(*) OVER (PARTITION BY area, decade) AS n
    FROM credits WHERE area <> 'UNKNOWN' AND decade IS NOT NULL
    GROUP BY area, decade, author
)
SELECT area, decade, count(*) AS n_authors, sum(x)::BIGINT AS n_credits,
       sum(x * (n + 1 - 2 * place)) / (count(*) * sum(x)) AS gini,
       sum(x) FILTER (place <= ceil(n / 100)) / sum(x) AS top_share
FROM ranked
GROUP BY area, decade

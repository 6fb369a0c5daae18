WITH grid AS (
    SELECT area, unnest(range(1950, 2025))::INTEGER AS year
    FROM (SELECT area FROM venue_areas UNION SELECT 'UNKNOWN')
),
counts AS (
    SELECT area, year, count(pub_key) AS n_papers
    FROM grid LEFT JOIN papers USING (area, year) GROUP BY area, year
)
SELECT area, year, n_papers,
       (sum(n_papers) OVER series)::BIGINT AS running_total,
       n_papers / nullif(sum(n_papers) OVER (PARTITION BY year), 0) AS share,
       (n_papers - lag(n_papers) OVER series) / nullif(lag(n_papers) OVER series, 0) AS growth
FROM counts
WINDOW series AS (PARTITION BY area ORDER BY year)

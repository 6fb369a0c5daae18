WITH main AS (
    SELECT author, decade, area FROM credits WHERE area <> 'UNKNOWN' AND decade IS NOT NULL
    GROUP BY author, decade, area
    QUALIFY row_number() OVER (PARTITION BY author, decade ORDER BY count(*) DESC, area) = 1
)
SELECT x.decade, x.area AS from_area, coalesce(y.area, 'NONE') AS to_area, count(*) AS n_authors
FROM main x LEFT JOIN main y ON y.author = x.author AND y.decade = x.decade::BIGINT + 10
GROUP BY ALL

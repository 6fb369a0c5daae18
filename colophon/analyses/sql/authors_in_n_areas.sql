SELECT count(*) AS n_authors
FROM (
    SELECT author FROM credits WHERE area <> 'UNKNOWN'
    GROUP BY author HAVING count(DISTINCT area) = 2
)

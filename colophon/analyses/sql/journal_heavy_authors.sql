SELECT count(*) AS n_authors
FROM (
    SELECT author FROM credits GROUP BY author
    HAVING count(*) FILTER (kind = 'article') > count(*) FILTER (kind = 'inproceedings')
)

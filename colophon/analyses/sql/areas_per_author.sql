SELECT author, count(DISTINCT area) AS n_areas FROM credits WHERE area <> 'UNKNOWN' GROUP BY author

SELECT author, count(*) AS n_papers FROM credits WHERE year >= 2000 GROUP BY author

SELECT author, count(*) AS n_papers FROM credits GROUP BY author

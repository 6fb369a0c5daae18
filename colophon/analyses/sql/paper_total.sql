SELECT count(*) AS n_papers FROM stored

SELECT area, count(*) AS n_papers FROM labelled GROUP BY area

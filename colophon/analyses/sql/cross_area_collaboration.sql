SELECT decade, least(x.main_area, y.main_area) AS area_a,
       greatest(x.main_area, y.main_area) AS area_b, count(*) AS n_pairs
FROM (SELECT DISTINCT author, coauthor, decade FROM coauthors) p
JOIN main_areas x ON x.author = p.author
JOIN main_areas y ON y.author = p.coauthor
WHERE p.author < p.coauthor AND decade IS NOT NULL
GROUP BY ALL

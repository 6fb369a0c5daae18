SELECT 'article' AS kind, count(*) AS n_papers FROM articles
UNION ALL
SELECT 'inproceedings', count(*) FROM inproceedings

SELECT c.area, count(DISTINCT c.pub_key) AS n_papers,
       count(DISTINCT c.pub_key) FILTER (c.area IS DISTINCT FROM c.assigned_area) AS n_moved_in,
       count(DISTINCT author) AS n_authors
FROM corrected c LEFT JOIN credits ON credits.kind = 'inproceedings' AND credits.pub_key = c.pub_key
WHERE c.area IS DISTINCT FROM 'UNKNOWN'
GROUP BY c.area

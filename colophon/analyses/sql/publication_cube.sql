WITH cells AS (
    SELECT kind AS k, coalesce(p.area, 'NONE') AS a, coalesce(p.decade::VARCHAR, 'undated') AS d,
           (kind, pub_key) AS paper, author
    FROM papers p LEFT JOIN credits USING (kind, pub_key)
)
SELECT coalesce(k, 'ALL') AS kind, coalesce(a, 'ALL') AS area, coalesce(d, 'ALL') AS decade,
       count(DISTINCT paper) AS n_papers, count(DISTINCT author) AS n_authors
FROM cells
GROUP BY CUBE (k, a, d)
HAVING n_papers > 0

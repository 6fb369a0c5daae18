WITH degrees AS (
    SELECT author, count(coauthor) AS n
    FROM (SELECT DISTINCT author FROM credits) LEFT JOIN links USING (author) GROUP BY author
),
triangles AS (
    SELECT x.author, count(*) AS n_closed
    FROM links x
    JOIN links y ON y.author = x.author AND x.coauthor < y.coauthor
    JOIN links z ON z.author = x.coauthor AND z.coauthor = y.coauthor
    GROUP BY x.author
)
SELECT author, n AS n_collaborators, coalesce(n_closed, 0) AS n_triangles,
       CASE WHEN n >= 2 THEN coalesce(n_closed, 0) / (n * (n - 1) / 2) END AS clustering
FROM degrees LEFT JOIN triangles USING (author)

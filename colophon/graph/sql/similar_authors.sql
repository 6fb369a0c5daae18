WITH circles AS (
    SELECT *, count(*) OVER (PARTITION BY author) AS size FROM links QUALIFY size >= 5
)
SELECT a.author AS author_a, b.author AS author_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM circles a
JOIN circles b ON a.coauthor = b.coauthor AND a.author < b.author
ANTI JOIN links ON links.author = a.author AND links.coauthor = b.author
GROUP BY a.author, b.author, a.size, b.size
HAVING 3 * n_shared >= a.size + b.size

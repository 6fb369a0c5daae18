WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY venue) AS size
    FROM (SELECT DISTINCT venue, author FROM credits WHERE kind = 'inproceedings')
)
SELECT a.venue AS venue_a, b.venue AS venue_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.venue < b.venue
GROUP BY a.venue, b.venue, a.size, b.size
HAVING n_shared >= 5 AND 20 * n_shared >= a.size + b.size - n_shared

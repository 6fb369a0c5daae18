WITH unlisted AS (
    SELECT venue, count(*) AS n_papers FROM papers
    WHERE kind = 'inproceedings' AND venue NOT IN (SELECT venue FROM venue_areas)
    GROUP BY venue
),
members AS (SELECT DISTINCT venue, author FROM credits WHERE kind = 'inproceedings'),
sizes AS (SELECT venue, count(*) AS size FROM members GROUP BY venue),
best AS (
    SELECT venue, area, count(*) AS votes
    FROM members
    JOIN (SELECT DISTINCT author, area FROM credits WHERE area <> 'UNKNOWN') USING (author)
    GROUP BY venue, area
    QUALIFY row_number() OVER (PARTITION BY venue ORDER BY count(*) DESC, area) = 1
)
SELECT venue AS booktitle, n_papers, coalesce(size, 0) AS n_authors, area AS suggested_area,
       coalesce(votes, 0) AS n_supporting, coalesce(votes, 0) / size AS support
FROM unlisted LEFT JOIN sizes USING (venue) LEFT JOIN best USING (venue)

WITH venues AS (
    SELECT kind, venue, count(*) AS n_papers, min(year) AS first_year, max(year) AS last_year
    FROM papers WHERE venue IS NOT NULL GROUP BY kind, venue
),
members AS (
    SELECT kind, venue, author, count(*) AS n_own, count(DISTINCT year) AS n_years
    FROM credits GROUP BY kind, venue, author
)
SELECT kind, venue, n_papers, first_year, last_year, count(author) AS n_authors,
       count(*) FILTER (n_years > 1) AS n_regulars,
       first(author ORDER BY n_own DESC, author) AS top_author
FROM venues LEFT JOIN members USING (kind, venue)
GROUP BY kind, venue, n_papers, first_year, last_year

WITH printed AS (
    SELECT kind, pub_key, unnest(authors) AS author, generate_subscripts(authors, 1) AS position
    FROM stored
),
numbered AS (
    SELECT kind, pub_key, author,
           row_number() OVER (
               PARTITION BY kind, pub_key ORDER BY min(position))::INTEGER AS author_no
    FROM printed WHERE author <> '' GROUP BY kind, pub_key, author
)
SELECT kind, pub_key, author, author_no, n_authors, area, year, decade
FROM numbered JOIN credits USING (kind, pub_key, author)

WITH merged_credits AS (
    SELECT kind, pub_key, unnest(authors) AS author,
           try_cast(year AS INTEGER) - try_cast(year AS INTEGER) % 10 AS decade
    FROM merged WHERE regexp_full_match(year, '\s*[+-]?[0-9]+\s*')
),
recounted AS (
    SELECT x.author, decade, count(DISTINCT y.author) AS n
    FROM merged_credits x JOIN merged_credits y USING (kind, pub_key, decade)
    WHERE x.author <> y.author AND x.author <> '' AND y.author <> ''
    GROUP BY x.author, decade
)
SELECT author, decade, coalesce(n_collaborators, 0) AS n_before, coalesce(n, 0) AS n_after
FROM collaborator_counts FULL JOIN recounted USING (author, decade)
WHERE n_before <> n_after

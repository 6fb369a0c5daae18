WITH names AS (
    SELECT area, pub_key, unnest(list_distinct(authors)) AS author
    FROM merged JOIN venue_areas USING (venue) WHERE kind = 'inproceedings'
)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, author)::INTEGER AS place,
       author, count(*) AS n_papers
FROM names
WHERE author <> ''
GROUP BY area, author
QUALIFY place <= 20

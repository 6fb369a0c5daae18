WITH titled AS (
    SELECT kind, pub_key, year, words, unnest(authors) AS author
    FROM title_words WHERE len(words) >= 4
),
compared AS (
    SELECT DISTINCT c.pub_key AS conference_key, j.pub_key AS journal_key,
           j.year::BIGINT - c.year AS lag_years,
           len(list_intersect(c.words, j.words)) AS n_both,
           len(list_distinct(c.words || j.words)) AS n_either
    FROM titled c JOIN titled j USING (author)
    WHERE c.kind = 'inproceedings' AND j.kind = 'article'
      AND j.year::BIGINT - c.year BETWEEN 0 AND 5
)
SELECT conference_key, journal_key, lag_years::INTEGER AS lag_years, n_both / n_either AS similarity
FROM compared
WHERE 10 * n_both >= 7 * n_either

WITH uses AS (
    SELECT area, decade, unnest(words) AS word FROM title_words WHERE kind = 'inproceedings'
),
scored AS (
    SELECT area, decade, word, count(*) AS n_papers,
           count(*) * ln((SELECT count(*) FROM inproceedings) / n_titles) AS score
    FROM uses JOIN (SELECT word, count(*) AS n_titles FROM uses GROUP BY word) USING (word)
    WHERE area <> 'UNKNOWN' AND decade IS NOT NULL
    GROUP BY area, decade, word, n_titles
)
SELECT area, decade,
       row_number() OVER (PARTITION BY area, decade ORDER BY score DESC, word)::INTEGER AS place,
       word, n_papers, score
FROM scored
QUALIFY place <= 10

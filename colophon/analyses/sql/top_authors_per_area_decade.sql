SELECT area, decade,
       row_number() OVER (
           PARTITION BY area, decade ORDER BY count(*) DESC, author)::INTEGER AS place,
       author, count(*) AS n_papers
FROM credits
WHERE area <> 'UNKNOWN' AND decade IS NOT NULL
GROUP BY area, decade, author
QUALIFY place <= 20

SELECT author, count(*) FILTER (kind = 'article') AS n_journal,
       count(*) FILTER (kind = 'inproceedings') AS n_conference, count(*) AS n_papers
FROM credits
WHERE year >= 2000
GROUP BY author

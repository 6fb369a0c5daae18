SELECT author, count(*) FILTER (kind = 'article') AS n_journal,
       count(*) FILTER (kind = 'inproceedings') AS n_conference
FROM credits
GROUP BY author
HAVING n_journal > 0

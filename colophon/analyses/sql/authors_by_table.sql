SELECT author, nullif(count(*) FILTER (kind = 'article'), 0) AS n_journal,
       nullif(count(*) FILTER (kind = 'inproceedings'), 0) AS n_conference
FROM credits
GROUP BY author

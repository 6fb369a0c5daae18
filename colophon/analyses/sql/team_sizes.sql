SELECT kind, decade, count(*) AS n_papers, count(*) FILTER (len(authors) = 1) AS n_solo,
       avg(len(authors)) AS avg_size, median(len(authors))::DOUBLE AS median_size,
       max(len(authors))::INTEGER AS max_size
FROM papers
WHERE decade IS NOT NULL AND len(authors) > 0
GROUP BY kind, decade

WITH totals AS (
    SELECT author, count(*) FILTER (area = 'Database') AS n_database,
           count(DISTINCT area) FILTER (area <> 'UNKNOWN') AS n_areas,
           count(*) FILTER (kind = 'article') AS n_journal,
           count(*) FILTER (kind = 'inproceedings') AS n_conference,
           count(*) FILTER (year >= 2000) AS n_recent
    FROM credits GROUP BY author
)
SELECT 'publication_counts' AS question, 'article' AS item, count(*)::DOUBLE AS amount FROM articles
UNION ALL
SELECT 'publication_counts', 'inproceedings', count(*) FROM inproceedings
UNION ALL
SELECT 'papers_per_area', area, count(*) FROM labelled GROUP BY area
UNION ALL
(SELECT 'top_authors_in_area', author, n_database FROM totals WHERE n_database > 0
 ORDER BY n_database DESC, author LIMIT 20)
UNION ALL
SELECT 'authors_in_n_areas', 'all', count(*) FROM totals WHERE n_areas = 2
UNION ALL
SELECT 'journal_heavy_authors', 'all', count(*) FROM totals WHERE n_journal > n_conference
UNION ALL
(SELECT 'top_recent_authors_in_cohort', author, n_recent FROM totals WHERE n_database > 0
 ORDER BY n_recent DESC, author LIMIT 5)
UNION ALL
(SELECT 'papers_per_decade', decade || '/' || kind, count(*) FROM papers WHERE year >= 1950
 GROUP BY kind, decade QUALIFY row_number() OVER (PARTITION BY kind ORDER BY decade) <= 7)
UNION ALL
(SELECT 'avg_collaborators', decade || '/' || area, avg(n_collaborators)
 FROM area_members JOIN collaborator_counts USING (author, decade)
 GROUP BY decade, area ORDER BY decade, area LIMIT 22)

SELECT totals.*, main_area, coalesce(n_links, 0) AS n_collaborators
FROM (
    SELECT author, count(*) FILTER (kind = 'article') AS n_journal,
           count(*) FILTER (kind = 'inproceedings') AS n_conference, sum(1 / n_authors) AS credit,
           min(year) AS first_year, max(year) AS last_year
    FROM credits GROUP BY author
) totals
LEFT JOIN main_areas USING (author)
LEFT JOIN (SELECT author, count(*) AS n_links FROM links GROUP BY author) USING (author)

SELECT array_to_string(own, '+') AS areas, len(own)::INTEGER AS n_areas, count(*) AS n_authors
FROM (
    SELECT list_sort(list(DISTINCT area)) AS own
    FROM credits WHERE area <> 'UNKNOWN' GROUP BY author
)
GROUP BY own

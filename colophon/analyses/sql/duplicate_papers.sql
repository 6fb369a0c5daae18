WITH entries AS (
    SELECT kind, pub_key, venue, year, list_sort(authors) AS names,
           lower(array_to_string(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), ' ')) AS wording
    FROM papers
)
SELECT kind, pub_key, min(pub_key) OVER copies AS kept_key, count(*) OVER copies AS n_entries
FROM entries
WHERE len(names) > 0 AND wording <> ''
WINDOW copies AS (PARTITION BY kind, venue, year, names, wording)
QUALIFY pub_key <> kept_key

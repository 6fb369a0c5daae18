WITH flagged AS (
    SELECT kind, unnest([
        CASE WHEN coalesce(title, '') = '' THEN 'no_title' END,
        CASE WHEN coalesce(venue, '') = '' THEN 'no_venue' END,
        CASE WHEN coalesce(year, '') = '' THEN 'no_year' END,
        CASE WHEN year <> '' AND parsed_year IS NULL THEN 'bad_year' END,
        CASE WHEN n_authors = 0 THEN 'no_authors' END,
        CASE WHEN len(list_filter(authors, lambda name: coalesce(name, '') = '')) > 0
             THEN 'empty_name' END,
        CASE WHEN len(list_filter(authors, lambda name: name LIKE ' %' OR name LIKE '% ')) > 0
             THEN 'padded_name' END,
        CASE WHEN title IS NOT NULL AND n_copies > 1 THEN 'double_entry' END
    ]) AS issue
    FROM (
        SELECT *, count(*) OVER (PARTITION BY kind, title, authors, venue, year) AS n_copies
        FROM stored
    )
    JOIN (SELECT kind, pub_key, year AS parsed_year, len(authors) AS n_authors FROM papers)
    USING (kind, pub_key)
),
grid AS (
    SELECT kind, unnest(['no_title', 'no_venue', 'no_year', 'bad_year', 'no_authors', 'empty_name',
                         'padded_name', 'double_entry']) AS issue
    FROM (VALUES ('article'), ('inproceedings')) kinds(kind)
)
SELECT grid.kind, grid.issue, count(flagged.issue) AS n_papers
FROM grid LEFT JOIN flagged ON flagged.kind = grid.kind AND flagged.issue = grid.issue
GROUP BY grid.kind, grid.issue

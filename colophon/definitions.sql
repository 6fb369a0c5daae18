WITH
-- Both paper tables as they are stored.
stored AS (
    SELECT 'article' AS kind, pub_key, title, authors, journal AS venue, year FROM articles
    UNION ALL
    SELECT 'inproceedings', pub_key, title, authors, booktitle, year FROM inproceedings
),
labelled AS (
    SELECT i.pub_key, i.title, i.authors, i.booktitle, i.year, coalesce(v.area, 'UNKNOWN') AS area
    FROM inproceedings i LEFT JOIN venue_areas v ON v.venue = i.booktitle
),
-- Papers with credited authors, an integer year, a decade and an area.
papers AS (
    SELECT *, year - year % 10 AS decade
    FROM (
        SELECT s.kind, s.pub_key, s.title, s.venue,
               list_distinct(list_filter(s.authors, lambda name: name <> '')) AS authors,
               CASE WHEN regexp_full_match(s.year, '\s*[+-]?[0-9]+\s*')
                    THEN try_cast(s.year AS INTEGER) END AS year,
               CASE WHEN s.kind = 'inproceedings' THEN coalesce(v.area, 'UNKNOWN') END AS area
        FROM stored s LEFT JOIN venue_areas v ON v.venue = s.venue
    )
),
credits AS (
    SELECT kind, pub_key, venue, area, year, decade, len(authors)::INTEGER AS n_authors,
           unnest(authors) AS author
    FROM papers
),
-- One row per paper and ordered pair of its authors.
coauthors AS (
    SELECT x.author, y.author AS coauthor, kind, pub_key, x.year, x.decade
    FROM credits x JOIN credits y USING (kind, pub_key)
    WHERE x.author <> y.author
),
links AS (
    SELECT DISTINCT author, coauthor FROM coauthors
),
collaborator_counts AS (
    SELECT author, decade, count(DISTINCT coauthor) AS n_collaborators
    FROM coauthors WHERE decade IS NOT NULL GROUP BY ALL
),
area_members AS (
    SELECT DISTINCT author, decade, area FROM credits WHERE area <> 'UNKNOWN' AND decade IS NOT NULL
),
main_areas AS (
    SELECT author, area AS main_area FROM credits WHERE area <> 'UNKNOWN' GROUP BY author, area
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, area) = 1
),
title_words AS (
    SELECT *, list_distinct(list_transform(
        regexp_extract_all(coalesce(title, ''), '[\p{L}\p{Nd}]+'), lambda word: lower(word)
    )) AS words
    FROM papers
),
usable_changes AS (
    SELECT DISTINCT * FROM paper_changes
    WHERE pub_key IS NOT NULL AND kind IN ('article', 'inproceedings')
),
-- The latest change of each paper, with cleaned values.
winning_changes AS (
    SELECT kind, pub_key, nullif(title, '') AS title,
           coalesce(list_filter(
               authors, lambda name, i: name IS NOT NULL AND list_position(authors, name) = i), []
           ) AS authors,
           nullif(venue, '') AS venue, nullif(year, '') AS year, change_id, change_type
    FROM usable_changes
    QUALIFY row_number() OVER (
        PARTITION BY kind, pub_key ORDER BY changed_at DESC, change_id DESC) = 1
),
-- The stored papers after the change feed.
merged AS (
    SELECT * FROM stored ANTI JOIN winning_changes USING (kind, pub_key)
    UNION ALL
    SELECT kind, pub_key, title, authors, venue, year FROM winning_changes
    WHERE change_type <> 'delete'
),
winning_updates AS (
    SELECT * FROM area_updates
    QUALIFY row_number() OVER (PARTITION BY pub_key ORDER BY updated_at DESC, update_id DESC) = 1
),
-- The labelled conference papers after the hand corrections.
corrected AS (
    SELECT l.* EXCLUDE (area), l.area AS assigned_area, u.updated_at,
           CASE WHEN u.update_id IS NULL THEN l.area ELSE u.area END AS area
    FROM labelled l LEFT JOIN winning_updates u USING (pub_key)
)

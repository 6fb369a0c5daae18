WITH sighted AS (
    SELECT change_id, changed_at, pub_key, unnest(authors) AS author
    FROM usable_changes WHERE change_type <> 'delete'
)
SELECT a.author AS author_a, b.author AS author_b, a.changed_at AS first_seen_at, a.pub_key
FROM sighted a
JOIN sighted b ON a.change_id = b.change_id AND a.author < b.author
ANTI JOIN links ON links.author = a.author AND links.coauthor = b.author
WHERE a.author <> ''
QUALIFY row_number() OVER (PARTITION BY a.author, b.author ORDER BY a.changed_at, a.change_id) = 1

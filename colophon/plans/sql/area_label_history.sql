WITH events AS (
    SELECT pub_key, area, NULL AS valid_from FROM labelled
    UNION ALL
    SELECT pub_key, area, updated_at FROM area_updates SEMI JOIN labelled USING (pub_key)
    QUALIFY row_number() OVER (PARTITION BY pub_key, updated_at ORDER BY update_id DESC) = 1
),
versions AS (
    SELECT * FROM events
    QUALIFY valid_from IS NULL
         OR area IS DISTINCT FROM lag(area) OVER (
                PARTITION BY pub_key ORDER BY valid_from NULLS FIRST)
)
SELECT pub_key, (row_number() OVER timeline - 1)::INTEGER AS version_no, area, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM versions
WINDOW timeline AS (PARTITION BY pub_key ORDER BY valid_from NULLS FIRST)

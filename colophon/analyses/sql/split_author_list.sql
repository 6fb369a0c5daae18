WITH lists AS (
    SELECT pub_key,
           string_split(regexp_replace(regexp_replace(authors_text, '^\[ ', ''), '\]$', ''), ' , ')
               AS pieces
    FROM author_lists
)
SELECT *, nullif(regexp_replace(regexp_replace(piece, '^"', ''), '"$', ''), '') AS author
FROM (
    SELECT pub_key, generate_subscripts(pieces, 1)::INTEGER AS piece_no, unnest(pieces) AS piece
    FROM lists
)
WHERE piece <> ''

WITH documents AS (
    SELECT line_id, kind, CASE WHEN json_valid(doc_json) THEN doc_json::JSON END AS doc
    FROM paper_exports
)
SELECT line_id, kind, doc ->> '_id' AS pub_key, doc ->> 'title' AS title,
       CASE json_type(doc, 'authors')
           WHEN 'ARRAY' THEN from_json(doc -> 'authors', '["VARCHAR"]')
           WHEN 'VARCHAR' THEN [doc ->> 'authors']
           ELSE []
       END AS authors,
       CASE kind WHEN 'article' THEN doc ->> 'journal' ELSE doc ->> 'booktitle' END AS venue,
       doc ->> 'year' AS year, doc ->> 'area' AS area
FROM documents
WHERE json_type(doc, '_id') = 'VARCHAR'

SELECT change_id,
       coalesce(
           list_filter(authors,
                       lambda name, i: name IS NOT NULL AND list_position(authors, name) = i),
           []
       ) AS authors
FROM paper_changes

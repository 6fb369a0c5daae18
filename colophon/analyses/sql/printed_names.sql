SELECT unnest(authors) AS author FROM stored

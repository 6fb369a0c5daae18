SELECT DISTINCT author, kind, venue FROM credits WHERE venue IS NOT NULL

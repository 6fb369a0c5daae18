SELECT kind, pub_key, year, decade FROM papers WHERE year IS NOT NULL

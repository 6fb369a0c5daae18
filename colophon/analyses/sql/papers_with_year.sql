SELECT kind, pub_key, year FROM stored WHERE year IS NOT NULL

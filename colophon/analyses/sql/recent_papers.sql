SELECT kind, pub_key, venue, year FROM papers WHERE year >= 2000

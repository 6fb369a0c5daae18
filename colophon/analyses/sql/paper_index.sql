SELECT kind, pub_key, venue, area, year FROM papers

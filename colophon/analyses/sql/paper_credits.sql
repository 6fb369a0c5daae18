SELECT author, kind, pub_key FROM credits

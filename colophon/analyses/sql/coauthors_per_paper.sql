SELECT author, coauthor, kind, pub_key, decade FROM coauthors WHERE decade IS NOT NULL

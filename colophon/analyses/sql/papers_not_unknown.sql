SELECT pub_key, booktitle, area FROM corrected WHERE area IS DISTINCT FROM 'UNKNOWN'

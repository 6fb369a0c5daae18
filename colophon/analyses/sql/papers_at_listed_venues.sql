SELECT pub_key, booktitle FROM inproceedings SEMI JOIN venue_areas ON venue = booktitle

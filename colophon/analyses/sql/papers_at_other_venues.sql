SELECT pub_key, booktitle FROM inproceedings ANTI JOIN venue_areas ON venue = booktitle

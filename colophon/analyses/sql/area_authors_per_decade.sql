SELECT author, decade, area FROM area_members

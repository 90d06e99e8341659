SELECT * FROM clean_schools

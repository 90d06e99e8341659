SELECT * FROM clean_majors

SELECT * FROM clean_schools WHERE contains(school_name, '理工')

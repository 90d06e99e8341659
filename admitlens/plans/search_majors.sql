SELECT code, name, category FROM clean_majors WHERE contains(name, '管理') OR contains(code, '管理')

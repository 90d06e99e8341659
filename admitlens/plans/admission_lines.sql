SELECT * FROM admission_lines

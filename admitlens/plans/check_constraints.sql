WITH school_keys AS (SELECT school_id, count(*) AS n FROM clean_schools GROUP BY school_id),
score_keys AS (SELECT id, count(*) AS n FROM clean_scores GROUP BY id),
major_keys AS (SELECT code, count(*) AS n FROM clean_majors GROUP BY code)
SELECT 'schools' AS table_name, 'pk' AS rule, (SELECT coalesce(sum(n), 0) FROM school_keys WHERE n > 1) AS violations
UNION ALL SELECT 'schools', 'name_required', (SELECT count(*) FROM clean_schools WHERE school_name IS NULL OR school_name = '')
UNION ALL SELECT 'schools', 'flag_domain', (SELECT count(*) FROM clean_schools WHERE NOT coalesce(is_985 IN (0, 1) AND is_211 IN (0, 1), false))
UNION ALL SELECT 'schools', 'name_length', (SELECT count(*) FROM clean_schools WHERE length(school_name) > 100)
UNION ALL SELECT 'scores', 'pk', (SELECT coalesce(sum(n), 0) FROM score_keys WHERE n > 1)
UNION ALL SELECT 'scores', 'id_length', (SELECT count(*) FROM clean_scores WHERE length(id) > 20)
UNION ALL SELECT 'scores', 'school_required', (SELECT count(*) FROM clean_scores WHERE school_id IS NULL)
UNION ALL SELECT 'scores', 'name_required', (SELECT count(*) FROM clean_scores WHERE school_name = '')
UNION ALL SELECT 'scores', 'fk_school', (SELECT count(*) FROM clean_scores s WHERE school_id IS NOT NULL
                                         AND NOT EXISTS (SELECT 1 FROM clean_schools d WHERE d.school_id = s.school_id))
UNION ALL SELECT 'scores', 'code_length', (SELECT count(*) FROM clean_scores WHERE length(code) > 20)
UNION ALL SELECT 'scores', 'degree_length', (SELECT count(*) FROM clean_scores WHERE length(degree_type) > 10)
UNION ALL SELECT 'majors', 'pk', (SELECT coalesce(sum(n), 0) FROM major_keys WHERE n > 1)
UNION ALL SELECT 'majors', 'name_required', (SELECT count(*) FROM clean_majors WHERE name IS NULL OR name = '')

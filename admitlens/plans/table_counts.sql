SELECT 'schools' AS table_name, 'loaded' AS stage, (SELECT count(*) FROM latest_school_rows) AS row_count
UNION ALL SELECT 'schools', 'clean', (SELECT count(*) FROM clean_schools)
UNION ALL SELECT 'scores', 'loaded', (SELECT count(*) FROM latest_score_rows)
UNION ALL SELECT 'scores', 'deduplicated', (SELECT count(*) FROM deduped_score_rows)
UNION ALL SELECT 'scores', 'clean', (SELECT count(*) FROM clean_scores)
UNION ALL SELECT 'majors', 'derived', (SELECT count(*) FROM (SELECT DISTINCT code, name FROM latest_score_rows))
UNION ALL SELECT 'majors', 'clean', (SELECT count(*) FROM clean_majors)

SELECT t.school_id, d.school_name, t.count, d.province, d.type, d.is_985, d.is_211
FROM (
    SELECT school_id, count(*) AS count FROM clean_scores WHERE school_id IS NOT NULL
    GROUP BY school_id ORDER BY count DESC, school_id LIMIT 20
) t LEFT JOIN clean_schools d ON t.school_id = d.school_id
ORDER BY t.count DESC, t.school_id

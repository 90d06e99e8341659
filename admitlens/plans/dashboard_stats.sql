WITH lists AS (
    SELECT 'schools' AS list, CAST(row_number() OVER (ORDER BY count DESC, school_id) AS INTEGER) AS position,
           CAST(school_id AS VARCHAR) AS key, school_name AS label, count
    FROM (SELECT t.school_id, d.school_name, t.count FROM (
            SELECT school_id, count(*) AS count FROM clean_scores WHERE school_id IS NOT NULL
            GROUP BY school_id ORDER BY count DESC, school_id LIMIT 20) t
          LEFT JOIN clean_schools d ON t.school_id = d.school_id)
    UNION ALL
    SELECT 'majors', CAST(row_number() OVER (ORDER BY count DESC, code, name) AS INTEGER), code, name, count
    FROM (SELECT code, name, count(*) AS count FROM clean_scores WHERE code <> '' AND name <> ''
          GROUP BY code, name ORDER BY count DESC, code, name LIMIT 20)
    UNION ALL
    SELECT 'provinces', CAST(row_number() OVER (ORDER BY count DESC, province) AS INTEGER), province, province, count
    FROM (SELECT province, count(*) AS count FROM enriched_scores WHERE province IS NOT NULL
          GROUP BY province ORDER BY count DESC, province LIMIT 20)
)
SELECT list, position, key, label, count,
       CAST(count(*) OVER (PARTITION BY list) AS INTEGER) AS list_length,
       max(CASE WHEN list = 'provinces' THEN count END) OVER () AS max_province_count
FROM lists
ORDER BY list, position

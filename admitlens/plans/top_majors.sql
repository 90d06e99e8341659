SELECT t.code, t.name, t.count, c.category
FROM (
    SELECT code, name, count(*) AS count FROM clean_scores WHERE code <> '' AND name <> ''
    GROUP BY code, name ORDER BY count DESC, code, name LIMIT 20
) t LEFT JOIN major_catalog c ON t.code = c.code
ORDER BY t.count DESC, t.code, t.name

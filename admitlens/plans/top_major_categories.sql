WITH top AS (
    SELECT t.code, t.count, c.category
    FROM (
        SELECT code, name, count(*) AS count FROM clean_scores WHERE code <> '' AND name <> ''
        GROUP BY code, name ORDER BY count DESC, code, name LIMIT 20
    ) t LEFT JOIN major_catalog c ON t.code = c.code
)
SELECT coalesce(nullif(category, ''), '未分类') AS category, CAST(sum(count) AS BIGINT) AS count
FROM top GROUP BY 1

WITH keyed AS (SELECT id, school_id, nullif(code, '') AS code, year, total FROM clean_scores),
means AS (
    SELECT school_id, code, avg(total) AS group_mean FROM keyed
    WHERE school_id IS NOT NULL AND code IS NOT NULL GROUP BY school_id, code
)
SELECT k.id, k.school_id, k.code, k.year, k.total, m.group_mean,
       CASE WHEN k.total >= m.group_mean THEN 1 ELSE 0 END AS admitted
FROM keyed k LEFT JOIN means m ON k.school_id = m.school_id AND k.code = m.code

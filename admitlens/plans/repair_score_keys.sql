WITH named AS (
    SELECT school_name, min(school_id) AS school_id
    FROM clean_schools WHERE school_name <> '' GROUP BY school_name HAVING count(*) = 1
),
repaired AS (
    SELECT s.id, s.school_id,
           CASE WHEN s.school_id IN (SELECT school_id FROM clean_schools) THEN s.school_id
                ELSE coalesce(n.school_id, s.school_id) END AS new_school_id,
           s.code,
           CASE WHEN s.code NOT IN (SELECT code FROM major_catalog)
                 AND '0' || s.code IN (SELECT code FROM major_catalog) THEN '0' || s.code
                ELSE s.code END AS new_code
    FROM clean_scores s LEFT JOIN named n ON s.school_name = n.school_name
)
SELECT id, school_id, new_school_id, code, new_code FROM repaired
WHERE school_id IS DISTINCT FROM new_school_id OR code <> new_code

WITH line_rows AS (
    SELECT l.school_full_name, l.code, l.name, d.type, d.province FROM admission_lines l
    LEFT JOIN clean_schools d ON l.school_id = d.school_id
)
SELECT 'score_line' AS task, count(*) AS rows_in,
       count(*) - count_if(school_full_name IS NOT NULL AND code IS NOT NULL AND name IS NOT NULL
                           AND type IS NOT NULL AND province IS NOT NULL) AS rows_dropped,
       count_if(school_full_name IS NOT NULL AND code IS NOT NULL AND name IS NOT NULL
                AND type IS NOT NULL AND province IS NOT NULL) AS rows_kept
FROM line_rows
UNION ALL
SELECT 'admission', count(*), count(*) - count_if(type IS NOT NULL AND nullif(code, '') IS NOT NULL),
       count_if(type IS NOT NULL AND nullif(code, '') IS NOT NULL)
FROM enriched_scores

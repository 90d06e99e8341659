WITH line_rows AS (
    SELECT d.type, l.code, d.province FROM admission_lines l
    LEFT JOIN clean_schools d ON l.school_id = d.school_id
    WHERE l.school_full_name IS NOT NULL AND l.code IS NOT NULL AND l.name IS NOT NULL
      AND d.type IS NOT NULL AND d.province IS NOT NULL
), admission_rows AS (
    SELECT type, nullif(code, '') AS code FROM enriched_scores WHERE type IS NOT NULL AND nullif(code, '') IS NOT NULL
), vals AS (
    SELECT 'score_line' AS task, 'type' AS column_name, type AS value FROM line_rows
    UNION ALL SELECT 'score_line', 'code', code FROM line_rows
    UNION ALL SELECT 'score_line', 'province', province FROM line_rows
    UNION ALL SELECT 'admission', 'type', type FROM admission_rows
    UNION ALL SELECT 'admission', 'code', code FROM admission_rows
), counted AS (
    SELECT task, column_name, value, count(*) AS frequency FROM vals WHERE value IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY task, column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS idx
FROM counted

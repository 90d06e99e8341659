WITH per_year AS (
    SELECT school_id, code, year, CAST(min(min_score) AS INTEGER) AS line
    FROM admission_lines
    WHERE school_id IS NOT NULL AND code IS NOT NULL AND year IS NOT NULL
    GROUP BY school_id, code, year
), with_prev AS (
    SELECT *, lag(year) OVER (PARTITION BY school_id, code ORDER BY year) AS previous_year,
              lag(line) OVER (PARTITION BY school_id, code ORDER BY year) AS previous_line
    FROM per_year
)
SELECT school_id, code, year, line, previous_year, previous_line,
       CAST(line - previous_line AS INTEGER) AS change,
       CASE WHEN line - previous_line > 0 THEN 'up' WHEN line - previous_line < 0 THEN 'down'
            WHEN line - previous_line = 0 THEN 'flat' END AS direction
FROM with_prev

WITH counts AS (
    SELECT school_id, code, year, count(*) AS applicants FROM clean_scores
    WHERE school_id IS NOT NULL AND code <> '' GROUP BY school_id, code, year
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY school_id, code ORDER BY year DESC NULLS LAST) AS rn FROM counts
    ) WHERE rn = 1
)
SELECT r.request_id, coalesce(l.applicants, 20) AS applicants, CAST(l.year AS INTEGER) AS history_year
FROM line_requests r LEFT JOIN latest l ON r.school_id = l.school_id AND nullif(trim(r.code), '') = l.code

WITH batch AS (
    SELECT code, max_by(name, ingest_seq) AS new_name FROM (
        SELECT nullif(trim(code), '') AS code, nullif(trim(name), '') AS name, ingest_seq FROM score_rows
    ) WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY code
)
SELECT coalesce(c.code, b.code) AS code, coalesce(b.new_name, c.name) AS name, c.category
FROM major_catalog c FULL OUTER JOIN batch b ON c.code = b.code

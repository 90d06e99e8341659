WITH asked AS (
    SELECT 'line' AS kind, school_id, trim(code) AS code, requested_at FROM line_requests
    UNION ALL
    SELECT 'chance' AS kind, school_id, trim(code) AS code, requested_at FROM chance_requests
), flagged AS (
    SELECT kind, CAST(date_trunc('month', requested_at) AS DATE) AS month,
           coalesce(school_id IN (SELECT school_id FROM clean_schools), false) AS known,
           EXISTS (SELECT 1 FROM clean_scores s
                   WHERE s.school_id = asked.school_id AND s.code = asked.code AND s.code <> '') AS history
    FROM asked
)
SELECT month, kind, count(*) AS requests, avg(CAST(known AS INTEGER)) AS known_share,
       avg(CAST(history AS INTEGER)) AS history_share, avg(CAST(known AND history AS INTEGER)) AS covered_share
FROM flagged
GROUP BY month, kind

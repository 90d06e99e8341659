WITH inventory AS (
    SELECT snapshot, count(*) AS row_count,
           CASE WHEN regexp_matches(snapshot, '^admission_scores_full_[0-9]{14}\.csv$') THEN 'scores'
                WHEN regexp_matches(snapshot, '^admission_scores_temp_[0-9]+_[0-9]{14}\.csv$') THEN 'scores_temp'
           END AS kind,
           regexp_extract(snapshot, '([0-9]{14})\.csv$', 1) AS stamp
    FROM score_rows GROUP BY snapshot
    UNION ALL
    SELECT snapshot, count(*), CASE WHEN regexp_matches(snapshot, '^school_list_[0-9]{14}\.csv$') THEN 'schools' END,
           regexp_extract(snapshot, '([0-9]{14})\.csv$', 1)
    FROM school_rows GROUP BY snapshot
)
SELECT kind, max_by(snapshot, stamp) AS snapshot,
       CAST(strptime(max(stamp), '%Y%m%d%H%M%S') AS TIMESTAMP) AS snapshot_ts,
       max_by(row_count, stamp) AS row_count
FROM inventory WHERE kind IS NOT NULL
GROUP BY kind

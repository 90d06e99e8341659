WITH typed AS (
    SELECT CASE WHEN regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(school_id), '^[+-]?[0-9]+', 0) AS INTEGER) END AS school_id,
           trim(school_name) AS school_name, trim(province) AS province, trim(type) AS type,
           CASE WHEN trim(is_985) = '是' THEN 1 ELSE 0 END AS is_985,
           CASE WHEN trim(is_211) = '是' THEN 1 ELSE 0 END AS is_211,
           CASE WHEN regexp_full_match(trim(recruit_number), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(recruit_number), '^[+-]?[0-9]+', 0) AS INTEGER) END AS recruit_number,
           CASE WHEN regexp_full_match(trim(rank), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(rank), '^[+-]?[0-9]+', 0) AS INTEGER) END AS rank,
           ingest_seq,
           CAST(strptime(regexp_extract(snapshot, '([0-9]{14})\.csv$', 1), '%Y%m%d%H%M%S') AS TIMESTAMP) AS ts
    FROM school_rows
), flagged AS (
    SELECT *,
           lag(struct_pack(school_name, province, type, is_985, is_211, recruit_number, rank))
               OVER (PARTITION BY school_id ORDER BY ingest_seq) AS prev,
           struct_pack(school_name, province, type, is_985, is_211, recruit_number, rank) AS cur
    FROM typed WHERE school_id IS NOT NULL
)
SELECT school_id,
       max_by(cur, ingest_seq).school_name AS school_name, max_by(cur, ingest_seq).province AS province,
       max_by(cur, ingest_seq).type AS type, max_by(cur, ingest_seq).is_985 AS is_985,
       max_by(cur, ingest_seq).is_211 AS is_211, max_by(cur, ingest_seq).recruit_number AS recruit_number,
       max_by(cur, ingest_seq).rank AS rank,
       min_by(ts, ingest_seq) AS created_at,
       coalesce(max_by(ts, CASE WHEN prev IS NOT NULL AND prev IS DISTINCT FROM cur THEN ingest_seq END),
                min_by(ts, ingest_seq)) AS updated_at
FROM flagged
GROUP BY school_id

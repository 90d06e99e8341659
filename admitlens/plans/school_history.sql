WITH listed AS (
    SELECT CASE WHEN regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(school_id), '^[+-]?[0-9]+', 0) AS INTEGER) END AS school_id,
           strptime(regexp_extract(snapshot, '([0-9]{14})', 1), '%Y%m%d%H%M%S') AS valid_from,
           trim(school_name) AS school_name, trim(province) AS province, trim(type) AS type,
           CASE WHEN trim(is_985) = '是' THEN 1 ELSE 0 END AS is_985,
           CASE WHEN trim(is_211) = '是' THEN 1 ELSE 0 END AS is_211,
           CASE WHEN regexp_full_match(trim(recruit_number), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(recruit_number), '^[+-]?[0-9]+', 0) AS INTEGER) END AS recruit_number,
           CASE WHEN regexp_full_match(trim(rank), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(rank), '^[+-]?[0-9]+', 0) AS INTEGER) END AS rank,
           ingest_seq
    FROM school_rows WHERE regexp_matches(snapshot, '^school_list_[0-9]{14}\.csv$')
),
latest AS (
    SELECT * FROM listed WHERE school_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_id, valid_from ORDER BY ingest_seq DESC) = 1
),
compared AS (
    SELECT *, row(school_name, province, type, is_985, is_211, recruit_number, rank) AS now,
           lag(row(school_name, province, type, is_985, is_211, recruit_number, rank)) OVER w AS before,
           row_number() OVER w AS place
    FROM latest WINDOW w AS (PARTITION BY school_id ORDER BY valid_from)
)
SELECT school_id, valid_from, lead(valid_from) OVER (PARTITION BY school_id ORDER BY valid_from) AS valid_to,
       school_name, province, type, is_985, is_211, recruit_number, rank
FROM compared WHERE place = 1 OR now IS DISTINCT FROM before

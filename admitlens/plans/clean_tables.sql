-- Clean tables shared by the reference queries (DuckDB).
-- Latest snapshots are chosen by the 14-digit timestamp in their names; the
-- clean school and score tables keep the row of greatest ingest_seq per key.
latest_score_snapshot AS (
    SELECT max_by(snapshot, regexp_extract(snapshot, '^admission_scores_full_([0-9]{14})\.csv$', 1)) AS snapshot
    FROM score_rows
    WHERE regexp_matches(snapshot, '^admission_scores_full_([0-9]{14})\.csv$')
),
latest_school_snapshot AS (
    SELECT max_by(snapshot, regexp_extract(snapshot, '^school_list_([0-9]{14})\.csv$', 1)) AS snapshot
    FROM school_rows
    WHERE regexp_matches(snapshot, '^school_list_([0-9]{14})\.csv$')
),
latest_score_rows AS (
    SELECT r.* FROM score_rows r JOIN latest_score_snapshot l ON r.snapshot = l.snapshot
),
latest_school_rows AS (
    SELECT r.* FROM school_rows r JOIN latest_school_snapshot l ON r.snapshot = l.snapshot
),
deduped_score_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (trim(id) AS id),
               row_number() OVER (PARTITION BY trim(id) ORDER BY ingest_seq DESC) AS rn
        FROM latest_score_rows
    ) WHERE rn = 1
),
clean_scores AS (
    SELECT * FROM (
    SELECT
        id AS id,
        data_type AS data_type,
        CASE WHEN regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(school_id), '^[+-]?[0-9]+', 0) AS INTEGER) END AS school_id,
        coalesce(trim(school_name), '') AS school_name,
        CASE WHEN regexp_full_match(trim(depart_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(depart_id), '^[+-]?[0-9]+', 0) AS INTEGER) END AS depart_id,
        coalesce(trim(depart_name), '') AS depart_name,
        coalesce(trim(code), '') AS code,
        coalesce(trim(name), '') AS name,
        coalesce(CASE WHEN regexp_full_match(trim(politics), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(politics), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS politics,
        coalesce(trim(politics_str), '') AS politics_str,
        coalesce(CASE WHEN regexp_full_match(trim(english), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(english), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS english,
        coalesce(trim(english_str), '') AS english_str,
        coalesce(CASE WHEN regexp_full_match(trim(special_one), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(special_one), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS special_one,
        coalesce(trim(special_one_str), '') AS special_one_str,
        coalesce(CASE WHEN regexp_full_match(trim(special_two), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(special_two), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS special_two,
        coalesce(trim(special_two_str), '') AS special_two_str,
        coalesce(CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(total), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS total,
        note AS note,
        CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(year), '^[+-]?[0-9]+', 0) AS INTEGER) END AS year,
        degree_type AS degree_type,
        special_remark AS special_remark,
        coalesce(CASE WHEN regexp_full_match(trim(diff_total), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_total), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS diff_total,
        coalesce(CASE WHEN regexp_full_match(trim(diff_politics), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_politics), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS diff_politics,
        coalesce(CASE WHEN regexp_full_match(trim(diff_english), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_english), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS diff_english,
        coalesce(CASE WHEN regexp_full_match(trim(diff_special_one), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_special_one), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS diff_special_one,
        coalesce(CASE WHEN regexp_full_match(trim(diff_special_two), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_special_two), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS diff_special_two,
        CASE WHEN regexp_full_match(trim(crawl_year), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(crawl_year), '^[+-]?[0-9]+', 0) AS INTEGER) END AS crawl_year
    FROM deduped_score_rows
    ) WHERE total > 0
),
typed_school_rows AS (
    SELECT CASE WHEN regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(school_id), '^[+-]?[0-9]+', 0) AS INTEGER) END AS school_id,
           trim(school_name) AS school_name,
           trim(province) AS province,
           trim(type) AS type,
           CASE WHEN trim(is_985) = '是' THEN 1 ELSE 0 END AS is_985,
           CASE WHEN trim(is_211) = '是' THEN 1 ELSE 0 END AS is_211,
           coalesce(CASE WHEN regexp_full_match(trim(recruit_number), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(recruit_number), '^[+-]?[0-9]+', 0) AS INTEGER) END, 0) AS recruit_number,
           coalesce(CASE WHEN regexp_full_match(trim(rank), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(rank), '^[+-]?[0-9]+', 0) AS INTEGER) END, 9999) AS rank,
           ingest_seq
    FROM latest_school_rows
),
clean_schools AS (
    SELECT school_id, school_name, province, type, is_985, is_211, recruit_number, rank FROM (
        SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY ingest_seq DESC) AS rn
        FROM typed_school_rows WHERE school_id IS NOT NULL
    ) WHERE rn = 1
),
clean_majors AS (
    SELECT code, min(name) AS name, '未分类' AS category FROM (
        SELECT nullif(trim(code), '') AS code, nullif(trim(name), '') AS name FROM latest_score_rows
    ) WHERE code IS NOT NULL AND name IS NOT NULL
    GROUP BY code
),
enriched_scores AS (
    SELECT s.*,
           d.school_name AS school_full_name, d.province, d.type, d.is_985, d.is_211, d.recruit_number, d.rank,
           CASE WHEN d.is_985 = 1 AND d.is_211 = 1 THEN '985&211'
                WHEN d.is_985 = 0 AND d.is_211 = 1 THEN '211'
                ELSE '普通院校' END AS school_type
    FROM clean_scores s LEFT JOIN clean_schools d ON s.school_id = d.school_id
),
major_scores AS (
    SELECT s.*, c.category AS major_category
    FROM clean_scores s LEFT JOIN major_catalog c ON s.code = c.code AND s.name = trim(c.name)
),
admission_lines AS (
    SELECT school_id, school_full_name, nullif(code, '') AS code, nullif(name, '') AS name, year,
           CAST(min(total) AS INTEGER) AS min_score, avg(total) AS avg_score, count(*) AS applicants
    FROM enriched_scores
    GROUP BY ALL
)

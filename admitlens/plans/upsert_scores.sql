WITH typed AS (
    SELECT trim(id) AS id,
           trim(data_type) AS data_type,
           CASE WHEN regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(school_id), '^[+-]?[0-9]+', 0) AS INTEGER) END AS school_id,
           trim(school_name) AS school_name,
           CASE WHEN regexp_full_match(trim(depart_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(depart_id), '^[+-]?[0-9]+', 0) AS INTEGER) END AS depart_id,
           trim(depart_name) AS depart_name,
           trim(code) AS code,
           trim(name) AS name,
           CASE WHEN regexp_full_match(trim(politics), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(politics), '^[+-]?[0-9]+', 0) AS INTEGER) END AS politics,
           trim(politics_str) AS politics_str,
           CASE WHEN regexp_full_match(trim(english), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(english), '^[+-]?[0-9]+', 0) AS INTEGER) END AS english,
           trim(english_str) AS english_str,
           CASE WHEN regexp_full_match(trim(special_one), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(special_one), '^[+-]?[0-9]+', 0) AS INTEGER) END AS special_one,
           trim(special_one_str) AS special_one_str,
           CASE WHEN regexp_full_match(trim(special_two), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(special_two), '^[+-]?[0-9]+', 0) AS INTEGER) END AS special_two,
           trim(special_two_str) AS special_two_str,
           CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(total), '^[+-]?[0-9]+', 0) AS INTEGER) END AS total,
           trim(note) AS note,
           CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(year), '^[+-]?[0-9]+', 0) AS INTEGER) END AS year,
           trim(degree_type) AS degree_type,
           trim(special_remark) AS special_remark,
           CASE WHEN regexp_full_match(trim(diff_total), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_total), '^[+-]?[0-9]+', 0) AS INTEGER) END AS diff_total,
           CASE WHEN regexp_full_match(trim(diff_politics), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_politics), '^[+-]?[0-9]+', 0) AS INTEGER) END AS diff_politics,
           CASE WHEN regexp_full_match(trim(diff_english), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_english), '^[+-]?[0-9]+', 0) AS INTEGER) END AS diff_english,
           CASE WHEN regexp_full_match(trim(diff_special_one), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_special_one), '^[+-]?[0-9]+', 0) AS INTEGER) END AS diff_special_one,
           CASE WHEN regexp_full_match(trim(diff_special_two), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(diff_special_two), '^[+-]?[0-9]+', 0) AS INTEGER) END AS diff_special_two,
           CASE WHEN regexp_full_match(trim(crawl_year), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(crawl_year), '^[+-]?[0-9]+', 0) AS INTEGER) END AS crawl_year,
           trim(id) AS trim_id, ingest_seq
    FROM score_rows
), versioned AS (
    SELECT *, struct_pack(data_type, school_name, depart_id, depart_name, code, name, politics, politics_str, english, english_str, special_one, special_one_str, special_two, special_two_str, total, note, year, degree_type, special_remark, diff_total, diff_politics, diff_english, diff_special_one, diff_special_two, crawl_year) AS v FROM typed
)
SELECT trim_id AS id,
       max_by(v, ingest_seq).data_type AS data_type,
       min_by(struct_pack(school_id), ingest_seq).school_id AS school_id,
       max_by(v, ingest_seq).school_name AS school_name,
       max_by(v, ingest_seq).depart_id AS depart_id,
       max_by(v, ingest_seq).depart_name AS depart_name,
       max_by(v, ingest_seq).code AS code,
       max_by(v, ingest_seq).name AS name,
       max_by(v, ingest_seq).politics AS politics,
       max_by(v, ingest_seq).politics_str AS politics_str,
       max_by(v, ingest_seq).english AS english,
       max_by(v, ingest_seq).english_str AS english_str,
       max_by(v, ingest_seq).special_one AS special_one,
       max_by(v, ingest_seq).special_one_str AS special_one_str,
       max_by(v, ingest_seq).special_two AS special_two,
       max_by(v, ingest_seq).special_two_str AS special_two_str,
       max_by(v, ingest_seq).total AS total,
       max_by(v, ingest_seq).note AS note,
       max_by(v, ingest_seq).year AS year,
       max_by(v, ingest_seq).degree_type AS degree_type,
       max_by(v, ingest_seq).special_remark AS special_remark,
       max_by(v, ingest_seq).diff_total AS diff_total,
       max_by(v, ingest_seq).diff_politics AS diff_politics,
       max_by(v, ingest_seq).diff_english AS diff_english,
       max_by(v, ingest_seq).diff_special_one AS diff_special_one,
       max_by(v, ingest_seq).diff_special_two AS diff_special_two,
       max_by(v, ingest_seq).crawl_year AS crawl_year
FROM versioned
GROUP BY trim_id

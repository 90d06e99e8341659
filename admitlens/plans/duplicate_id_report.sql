SELECT trim(id) AS id, count(*) AS rows, CAST(count(DISTINCT snapshot) AS INTEGER) AS snapshots,
       count(DISTINCT struct_pack(id, data_type, school_id, school_name, depart_id, depart_name, code, name, politics, politics_str, english, english_str, special_one, special_one_str, special_two, special_two_str, total, note, year, degree_type, special_remark, diff_total, diff_politics, diff_english, diff_special_one, diff_special_two, crawl_year)) AS versions,
       count(DISTINCT CASE WHEN regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(school_id), '^[+-]?[0-9]+', 0) AS INTEGER) END) AS school_ids
FROM score_rows
GROUP BY trim(id)
HAVING count(*) > 1

SELECT 'school_id' AS column_name,
       count_if(school_id IS NULL) AS nulls,
       count_if(trim(school_id) = '') AS empties,
       count_if(regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(school_id), '.')) AS with_fraction,
       count_if(school_id IS NOT NULL AND trim(school_id) <> '' AND NOT regexp_full_match(trim(school_id), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'depart_id' AS column_name,
       count_if(depart_id IS NULL) AS nulls,
       count_if(trim(depart_id) = '') AS empties,
       count_if(regexp_full_match(trim(depart_id), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(depart_id), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(depart_id), '.')) AS with_fraction,
       count_if(depart_id IS NOT NULL AND trim(depart_id) <> '' AND NOT regexp_full_match(trim(depart_id), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'politics' AS column_name,
       count_if(politics IS NULL) AS nulls,
       count_if(trim(politics) = '') AS empties,
       count_if(regexp_full_match(trim(politics), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(politics), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(politics), '.')) AS with_fraction,
       count_if(politics IS NOT NULL AND trim(politics) <> '' AND NOT regexp_full_match(trim(politics), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'english' AS column_name,
       count_if(english IS NULL) AS nulls,
       count_if(trim(english) = '') AS empties,
       count_if(regexp_full_match(trim(english), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(english), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(english), '.')) AS with_fraction,
       count_if(english IS NOT NULL AND trim(english) <> '' AND NOT regexp_full_match(trim(english), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'special_one' AS column_name,
       count_if(special_one IS NULL) AS nulls,
       count_if(trim(special_one) = '') AS empties,
       count_if(regexp_full_match(trim(special_one), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(special_one), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(special_one), '.')) AS with_fraction,
       count_if(special_one IS NOT NULL AND trim(special_one) <> '' AND NOT regexp_full_match(trim(special_one), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'special_two' AS column_name,
       count_if(special_two IS NULL) AS nulls,
       count_if(trim(special_two) = '') AS empties,
       count_if(regexp_full_match(trim(special_two), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(special_two), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(special_two), '.')) AS with_fraction,
       count_if(special_two IS NOT NULL AND trim(special_two) <> '' AND NOT regexp_full_match(trim(special_two), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'total' AS column_name,
       count_if(total IS NULL) AS nulls,
       count_if(trim(total) = '') AS empties,
       count_if(regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(total), '.')) AS with_fraction,
       count_if(total IS NOT NULL AND trim(total) <> '' AND NOT regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'year' AS column_name,
       count_if(year IS NULL) AS nulls,
       count_if(trim(year) = '') AS empties,
       count_if(regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(year), '.')) AS with_fraction,
       count_if(year IS NOT NULL AND trim(year) <> '' AND NOT regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'crawl_year' AS column_name,
       count_if(crawl_year IS NULL) AS nulls,
       count_if(trim(crawl_year) = '') AS empties,
       count_if(regexp_full_match(trim(crawl_year), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(crawl_year), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(crawl_year), '.')) AS with_fraction,
       count_if(crawl_year IS NOT NULL AND trim(crawl_year) <> '' AND NOT regexp_full_match(trim(crawl_year), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'diff_total' AS column_name,
       count_if(diff_total IS NULL) AS nulls,
       count_if(trim(diff_total) = '') AS empties,
       count_if(regexp_full_match(trim(diff_total), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(diff_total), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(diff_total), '.')) AS with_fraction,
       count_if(diff_total IS NOT NULL AND trim(diff_total) <> '' AND NOT regexp_full_match(trim(diff_total), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'diff_politics' AS column_name,
       count_if(diff_politics IS NULL) AS nulls,
       count_if(trim(diff_politics) = '') AS empties,
       count_if(regexp_full_match(trim(diff_politics), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(diff_politics), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(diff_politics), '.')) AS with_fraction,
       count_if(diff_politics IS NOT NULL AND trim(diff_politics) <> '' AND NOT regexp_full_match(trim(diff_politics), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'diff_english' AS column_name,
       count_if(diff_english IS NULL) AS nulls,
       count_if(trim(diff_english) = '') AS empties,
       count_if(regexp_full_match(trim(diff_english), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(diff_english), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(diff_english), '.')) AS with_fraction,
       count_if(diff_english IS NOT NULL AND trim(diff_english) <> '' AND NOT regexp_full_match(trim(diff_english), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'diff_special_one' AS column_name,
       count_if(diff_special_one IS NULL) AS nulls,
       count_if(trim(diff_special_one) = '') AS empties,
       count_if(regexp_full_match(trim(diff_special_one), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(diff_special_one), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(diff_special_one), '.')) AS with_fraction,
       count_if(diff_special_one IS NOT NULL AND trim(diff_special_one) <> '' AND NOT regexp_full_match(trim(diff_special_one), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows
UNION ALL
SELECT 'diff_special_two' AS column_name,
       count_if(diff_special_two IS NULL) AS nulls,
       count_if(trim(diff_special_two) = '') AS empties,
       count_if(regexp_full_match(trim(diff_special_two), '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count_if(regexp_full_match(trim(diff_special_two), '[+-]?[0-9]+(\.[0-9]+)?') AND contains(trim(diff_special_two), '.')) AS with_fraction,
       count_if(diff_special_two IS NOT NULL AND trim(diff_special_two) <> '' AND NOT regexp_full_match(trim(diff_special_two), '[+-]?[0-9]+(\.[0-9]+)?')) AS others
FROM score_rows

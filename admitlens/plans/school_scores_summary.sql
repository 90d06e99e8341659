SELECT a.*, d.province, d.type, d.is_985, d.is_211, d.rank
FROM (
    SELECT school_id, school_name, year,
           avg(total) AS avg_total_score, avg(politics) AS avg_politics_score,
           avg(english) AS avg_english_score, avg(special_one) AS avg_special_one_score,
           avg(special_two) AS avg_special_two_score, count(*) AS major_count
    FROM clean_scores
    GROUP BY school_id, school_name, year
) a LEFT JOIN clean_schools d ON a.school_id = d.school_id

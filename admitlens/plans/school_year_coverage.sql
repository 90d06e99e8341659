SELECT c.school_id, c.crawl_year, s.school_name, c.records, c.majors, c.complete_share
FROM (
    SELECT school_id, crawl_year, count(*) AS records, count(DISTINCT nullif(code, '')) AS majors,
           avg(CASE WHEN politics > 0 AND english > 0 AND special_one > 0 AND special_two > 0
                    THEN 1.0 ELSE 0.0 END) AS complete_share
    FROM clean_scores
    WHERE school_id IS NOT NULL AND crawl_year IS NOT NULL
    GROUP BY school_id, crawl_year
) c LEFT JOIN clean_schools s ON c.school_id = s.school_id

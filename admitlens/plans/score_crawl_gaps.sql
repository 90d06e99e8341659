SELECT s.school_id, y.crawl_year, s.school_name
FROM clean_schools s CROSS JOIN (VALUES (2022), (2023), (2024)) y(crawl_year)
WHERE NOT EXISTS (
    SELECT 1 FROM clean_scores c WHERE c.school_id = s.school_id AND c.crawl_year = y.crawl_year
)

SELECT r.request_id, r.school_id, trim(r.code) AS code, CAST(coalesce(r.year, 2023) AS INTEGER) AS year,
       CASE WHEN s.school_id IS NOT NULL THEN 'ok' ELSE 'unknown_school' END AS status,
       s.school_name, s.province, s.type, s.is_985, s.is_211, s.rank
FROM line_requests r LEFT JOIN clean_schools s ON r.school_id = s.school_id

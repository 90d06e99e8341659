WITH normalized AS (
    SELECT p.province,
           coalesce(l.short_name, s.short_name,
               CASE WHEN suffix(p.province, '特别行政区') THEN left(p.province, length(p.province) - 5)
                    WHEN suffix(p.province, '自治区') THEN left(p.province, length(p.province) - 3)
                    WHEN suffix(p.province, '省') THEN left(p.province, length(p.province) - 1)
                    WHEN suffix(p.province, '市') THEN left(p.province, length(p.province) - 1)
                    WHEN suffix(p.province, '维吾尔') THEN left(p.province, length(p.province) - 3)
                    WHEN suffix(p.province, '回族') THEN left(p.province, length(p.province) - 2)
                    WHEN suffix(p.province, '壮族') THEN left(p.province, length(p.province) - 2)
                    ELSE p.province END) AS short_name
    FROM (SELECT DISTINCT province FROM clean_schools WHERE province IS NOT NULL) p
    LEFT JOIN province_aliases l ON p.province = l.long_name
    LEFT JOIN province_aliases s ON p.province = s.short_name
), counts AS (
    SELECT province, count(*) AS count FROM enriched_scores WHERE province IS NOT NULL GROUP BY province
), per_region AS (
    SELECT n.short_name AS region, max(c.count) AS count
    FROM counts c JOIN normalized n ON c.province = n.province GROUP BY 1
)
SELECT a.short_name AS region, coalesce(r.count, 0) AS count
FROM province_aliases a LEFT JOIN per_region r ON a.short_name = r.region

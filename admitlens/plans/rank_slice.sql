SELECT CAST(row_number() OVER (ORDER BY count DESC, province ASC NULLS LAST) AS INTEGER) AS position,
       province, avg_score, count
FROM (SELECT province, avg(total) AS avg_score, count(*) AS count FROM enriched_scores GROUP BY province)
ORDER BY count DESC, province ASC NULLS LAST
LIMIT 10

SELECT school_type, year, avg(total) AS avg_total_score, count(*) AS record_count
FROM enriched_scores
GROUP BY school_type, year

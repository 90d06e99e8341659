SELECT code, name, year, avg(total) AS avg_total_score, count(*) AS school_count
FROM clean_scores
GROUP BY code, name, year

SELECT province, count(*) AS count FROM enriched_scores WHERE province IS NOT NULL
GROUP BY province ORDER BY count DESC, province LIMIT 20

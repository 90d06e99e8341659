SELECT * FROM enriched_scores

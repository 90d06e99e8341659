SELECT * FROM clean_scores

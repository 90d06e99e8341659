SELECT * FROM major_scores

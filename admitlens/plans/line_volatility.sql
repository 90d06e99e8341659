WITH yearly AS (
    SELECT school_id, code, year, min(total) AS line
    FROM clean_scores
    WHERE school_id IS NOT NULL AND code <> '' AND year IS NOT NULL
    GROUP BY school_id, code, year
)
SELECT school_id, code, count(*) AS years, CAST(max(line) - min(line) AS INTEGER) AS spread,
       stddev_samp(line) AS deviation
FROM yearly
GROUP BY school_id, code

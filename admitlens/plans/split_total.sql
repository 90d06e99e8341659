WITH d AS (
    SELECT *, score IS NOT NULL AND politics IS NULL AS derived,
           CAST(floor(0.2 * score) AS INTEGER) AS p, CAST(floor(0.3 * score) AS INTEGER) AS e
    FROM chance_requests
)
SELECT request_id,
       CASE WHEN derived THEN p ELSE politics END AS politics,
       CASE WHEN derived THEN e ELSE english END AS english,
       CASE WHEN derived THEN CAST(floor((score - p - e) / 2) AS INTEGER) ELSE special_one END AS special_one,
       CASE WHEN derived THEN CAST(score - p - e - floor((score - p - e) / 2) AS INTEGER) ELSE special_two END AS special_two,
       derived
FROM d

WITH lines AS (
    SELECT school_id, code, min(total) AS line
    FROM (SELECT *, max(year) OVER (PARTITION BY school_id, code) AS latest FROM clean_scores WHERE year IS NOT NULL AND code != '')
    WHERE year = latest AND school_id IN (SELECT school_id FROM clean_schools)
    GROUP BY school_id, code
),
sizes AS (SELECT school_id, count(*) AS majors FROM lines GROUP BY school_id),
pairs AS (
    SELECT a.school_id, b.school_id AS other_school_id, count(*) AS shared_majors, avg(b.line - a.line) AS line_gap
    FROM lines a JOIN lines b ON a.code = b.code AND a.school_id != b.school_id
    GROUP BY ALL
),
rated AS (
    SELECT p.*, shared_majors / (s.majors + o.majors - shared_majors) AS likeness
    FROM pairs p JOIN sizes s ON p.school_id = s.school_id JOIN sizes o ON p.other_school_id = o.school_id
)
SELECT school_id, row_number() OVER (PARTITION BY school_id ORDER BY likeness DESC, other_school_id) AS position,
       other_school_id, likeness, shared_majors, line_gap
FROM rated QUALIFY position <= 10

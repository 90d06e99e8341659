SELECT code, list_sort(list(DISTINCT name)) AS names, count(*) AS rows
FROM clean_scores
WHERE code <> '' AND name <> ''
GROUP BY code
HAVING count(DISTINCT name) >= 2

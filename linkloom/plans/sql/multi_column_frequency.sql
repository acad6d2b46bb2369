SELECT category, count(*) FILTER (slot = 1) AS n_first, count(*) FILTER (slot = 2) AS n_second, count(*) AS n
FROM (SELECT type_names[1] AS category, 1 AS slot FROM forms UNION ALL SELECT type_names[2], 2 FROM forms)
WHERE category IS NOT NULL
GROUP BY category

SELECT
    CASE grouping(type_1, type_2) WHEN 0 THEN 'pair' WHEN 1 THEN 'first' ELSE 'all' END AS level, type_1, type_2,
    count(*) AS n, count(DISTINCT species.url) AS n_species, max(height) AS max_height,
    avg(base_experience) AS mean_experience, median(base_experience) AS median_experience
FROM (SELECT *, type_names[1] AS type_1, type_names[2] AS type_2 FROM forms)
GROUP BY ROLLUP (type_1, type_2)
HAVING count(*) > 0

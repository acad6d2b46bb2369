WITH pairs AS (
    SELECT DISTINCT
        a.id AS pre_id, b.id AS evolve_id, a.type_names[1] AS from_category, b.type_names[1] AS to_category,
        b.base_experience::BIGINT - a.base_experience AS gain
    FROM steps JOIN forms a ON a.name = pre_evo JOIN forms b ON b.name = evolve
)
SELECT from_category, to_category, count(*) AS n, n / sum(n) OVER (PARTITION BY from_category) AS share,
    avg(gain) AS mean_gain
FROM pairs
WHERE from_category IS NOT NULL AND to_category IS NOT NULL
GROUP BY from_category, to_category

WITH attacks AS (
    SELECT
        id,
        CASE WHEN c.url IS NOT NULL THEN coalesce(list_product([
            CASE
                WHEN list_contains(doc ->> '$.damage_relations.no_damage_to[*].name', held) THEN 0
                WHEN list_contains(targets, held) THEN 2
                WHEN list_contains(doc ->> '$.damage_relations.half_damage_to[*].name', held) THEN 0.5
                ELSE 1
            END
            FOR held IN list_distinct(type_names[1:2])
        ]), 1) END AS multiplier
    FROM forms LEFT JOIN categories c ON true
)
SELECT
    id, count(*) FILTER (multiplier > 1) AS n_weak, count(*) FILTER (multiplier > 0 AND multiplier < 1) AS n_resist,
    count(*) FILTER (multiplier = 0) AS n_immune, max(multiplier) AS worst
FROM attacks
GROUP BY id

WITH children AS (
    SELECT doc, doc ->> '$.chain.species.name' AS root, unnest(doc ->> '$.chain.evolves_to[*].species.name') AS child
    FROM listing l JOIN chain_documents USING (url)
    WHERE l.kind = 'chain' AND (doc ->> '$.chain.species.name') IN (SELECT name FROM listed_entities)
),
pairs AS (
    SELECT root AS pre_evo, child AS evolve FROM children
    UNION ALL
    SELECT child, unnest(doc ->> '$.chain.evolves_to[*].evolves_to[*].species.name') FROM children
),
compared AS (
    SELECT pre_evo, evolve, [b.base_stats[i]::BIGINT - a.base_stats[i] FOR i IN range(1, 7)] AS gains
    FROM pairs JOIN listed_entities a ON a.name = pre_evo JOIN listed_entities b ON b.name = evolve
    WHERE a.is_default AND b.is_default
)
SELECT pre_evo, evolve, CASE WHEN value IS NOT NULL THEN (FROM stat_labels)[list_position(gains, value)] END AS stats,
    value
FROM (SELECT *, list_max(gains) AS value FROM compared)
ORDER BY value DESC NULLS LAST, pre_evo, evolve, stats
LIMIT 7

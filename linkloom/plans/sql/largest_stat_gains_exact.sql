WITH compared AS (
    SELECT a.name AS pre_evo, b.name AS evolve,
        [b.base_stats[i]::BIGINT - a.base_stats[i] FOR i IN range(1, 7)] AS gains
    FROM nodes JOIN entity_documents a ON a.name = names[-2] JOIN entity_documents b ON b.name = names[-1]
    WHERE a.is_default AND b.is_default
)
SELECT pre_evo, evolve, CASE WHEN value IS NOT NULL THEN (FROM stat_labels)[list_position(gains, value)] END AS stats,
    value
FROM (SELECT *, list_max(gains) AS value FROM compared)
ORDER BY value DESC NULLS LAST, pre_evo, evolve, stats
LIMIT 7

WITH totals AS (
    SELECT name, max(list_sum(base_stats[1:6]))::BIGINT AS total
    FROM entity_documents
    WHERE is_default AND list_count(base_stats[1:6]) = 6
    GROUP BY name
)
SELECT
    url, coalesce(array_to_string(places, '.'), '') AS path, len(places)::INT AS n_steps,
    array_to_string([coalesce(n, '?') FOR n IN names], '>') AS lineage, leaf.total - root.total AS total_gain
FROM nodes LEFT JOIN totals root ON root.name = names[1] LEFT JOIN totals leaf ON leaf.name = names[-1]
WHERE len(children) = 0

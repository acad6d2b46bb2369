SELECT
    url,
    CASE WHEN doc IS NOT NULL THEN 'loaded' WHEN status = 200 THEN 'malformed' ELSE 'failed' END AS outcome,
    id, name, is_default, height, weight, base_experience,
    doc ->> '$.species.name' AS species,
    len(base_stats)::INT AS n_stats, len(type_names)::INT AS n_types, len(move_names)::INT AS n_moves,
    len(json_extract(doc, '$.moves[*].version_group_details[*]'))::INT AS n_details
FROM entity_responses

WITH applied AS (
    FROM entity_versions
    WHERE epoch_us(fetched_at) <= epoch_us(TIMESTAMP '2026-03-16')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    url, fetch_id, fetched_at, id, name, is_default, height, weight,
    TRY_CAST(regexp_extract(json_extract(doc, '$.order'), '^-?\d+$') AS INT) AS sort_order,
    base_experience, doc ->> '$.species.name' AS species,
    len(base_stats)::INT AS n_stats, len(type_names)::INT AS n_types, len(move_names)::INT AS n_moves,
    len(json_extract(doc, '$.moves[*].version_group_details[*]'))::INT AS n_details
FROM applied
WHERE doc IS NOT NULL
UNION ALL
SELECT
    url, NULL, NULL, id, name, is_default, height, weight, sort_order, base_experience, species.name,
    len(base_stats)::INT, len(type_names)::INT, len(move_names)::INT, coalesce(len(flatten(methods)), 0)::INT
FROM stored_entities
WHERE url NOT IN (SELECT url FROM applied)
QUALIFY id = min(id) OVER (PARTITION BY url)

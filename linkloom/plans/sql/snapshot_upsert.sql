SELECT
    url,
    CASE WHEN url IN (SELECT url FROM entities) THEN 'updated' ELSE 'inserted' END AS action,
    fetch_id, name, is_default, height, weight, base_experience, len(move_names)::INT AS n_moves
FROM current_entities
WHERE doc IS NOT NULL
UNION ALL
SELECT url, 'kept', NULL, name, is_default, height, weight, base_experience, len(move_names)::INT
FROM stored_entities
WHERE url NOT IN (SELECT url FROM current_entities)
QUALIFY id = min(id) OVER (PARTITION BY url)

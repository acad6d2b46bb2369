WITH known AS (
    SELECT id, unnest(list_distinct(move_names)) AS move, list_unique(move_names)::BIGINT AS size FROM stored_entities
)
SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM known a JOIN known b ON a.move = b.move AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))

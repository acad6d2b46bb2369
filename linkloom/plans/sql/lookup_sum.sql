WITH sums AS (
    SELECT id, sum(n) AS value, count(*) - count(n) AS n_unknown
    FROM (SELECT id, unnest(move_names) AS move FROM stored_entities)
    LEFT JOIN (SELECT move, count(*) AS n FROM level_ups GROUP BY move) USING (move)
    GROUP BY id
)
SELECT id, coalesce(value, 0)::BIGINT AS value, coalesce(n_unknown, 0) AS n_unknown FROM entities
    LEFT JOIN sums USING (id)

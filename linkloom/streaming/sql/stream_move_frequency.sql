SELECT move, count(*) AS n, count(DISTINCT url) AS n_entities
FROM (
    SELECT url, move, unnest(ways) AS method
    FROM (SELECT url, unnest(move_names) AS move, unnest(methods) AS ways FROM current_entities WHERE is_default)
)
WHERE method = 'level-up' AND move IS NOT NULL
GROUP BY move

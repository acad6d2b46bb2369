WITH entries AS (
    SELECT ordinal, unnest(move_names) AS move, unnest(methods) AS ways, generate_subscripts(methods, 1) AS place
    FROM listed_entities
    WHERE is_default
)
SELECT move, count(*) AS n
FROM (SELECT *, unnest(ways) AS method FROM entries)
WHERE method = 'level-up' AND move IS NOT NULL
GROUP BY move
ORDER BY n DESC, min((ordinal, place)), move
LIMIT 1

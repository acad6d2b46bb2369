SELECT
    version_group, method,
    (row_number() OVER (PARTITION BY version_group, method ORDER BY count(DISTINCT id) DESC, move))::INT AS position,
    move, count(DISTINCT id) AS n_entities
FROM details
WHERE is_default AND version_group IS NOT NULL AND method IS NOT NULL AND move IS NOT NULL
GROUP BY version_group, method, move
QUALIFY position <= 7

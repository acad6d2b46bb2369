WITH sets AS (
    SELECT id, name, coalesce(learned, []) AS learned
    FROM forms LEFT JOIN (SELECT id, list(DISTINCT move ORDER BY move) AS learned FROM level_ups GROUP BY id) USING (id)
)
SELECT DISTINCT
    a.id AS pre_id, b.id AS evolve_id,
    len(list_intersect(a.learned, b.learned))::INT AS n_kept,
    (len(b.learned) - n_kept)::INT AS n_gained,
    (len(a.learned) - n_kept)::INT AS n_lost,
    coalesce(array_to_string([m FOR m IN b.learned IF NOT list_contains(a.learned, m)], ','), '') AS gained
FROM steps JOIN sets a ON a.name = pre_evo JOIN sets b ON b.name = evolve

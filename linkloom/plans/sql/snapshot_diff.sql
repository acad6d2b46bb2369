WITH compared AS (
    SELECT
        url, o.id IS NOT NULL AS was_known, doc IS NOT NULL AS readable, status,
        concat_ws(
            ',',
            CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
            CASE WHEN o.is_default IS DISTINCT FROM n.is_default THEN 'is_default' END,
            CASE WHEN o.height IS DISTINCT FROM n.height THEN 'height' END,
            CASE WHEN o.weight IS DISTINCT FROM n.weight THEN 'weight' END,
            CASE WHEN o.base_experience IS DISTINCT FROM n.base_experience THEN 'base_experience' END,
            CASE WHEN o.base_stats IS DISTINCT FROM n.base_stats THEN 'stats' END,
            CASE WHEN o.type_names IS DISTINCT FROM n.type_names THEN 'types' END,
            CASE WHEN o.move_names IS DISTINCT FROM n.move_names THEN 'moves' END
        ) AS differing
    FROM stored_entities o FULL JOIN entity_responses n USING (url)
)
SELECT
    url,
    CASE
        WHEN readable AND NOT was_known THEN 'added'
        WHEN was_known AND status IN (404, 410) THEN 'removed'
        WHEN was_known AND NOT readable THEN 'unknown'
        WHEN was_known AND differing <> '' THEN 'changed'
    END AS change,
    CASE WHEN change = 'changed' THEN differing END AS changed_fields
FROM compared
WHERE change IS NOT NULL

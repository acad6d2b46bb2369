SELECT
    label AS species,
    CASE WHEN label IN (SELECT name FROM entities) THEN 'not_default' ELSE 'no_entity' END AS reason,
    n_steps,
    (
        SELECT min(name)
        FROM forms
        WHERE regexp_replace(lower(name), '[\s_-]', '', 'g') = regexp_replace(lower(label), '[\s_-]', '', 'g')
    ) AS suggestion
FROM (
    SELECT label, count(*) AS n_steps
    FROM (SELECT unnest(list_distinct([pre_evo, evolve])) AS label FROM steps)
    GROUP BY label
)
WHERE NOT EXISTS (FROM forms WHERE name = label)

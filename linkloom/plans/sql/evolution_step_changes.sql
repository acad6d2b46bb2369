WITH old AS (FROM steps WHERE url IN (SELECT url FROM chain_responses WHERE doc IS NOT NULL OR status IN (404, 410))),
new AS (SELECT url, names[-2] AS pre_evo, names[-1] AS evolve FROM nodes WHERE len(places) IN (1, 2))
FROM (
    SELECT *, 'added' AS change FROM (FROM new EXCEPT FROM old)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)
)
WHERE pre_evo IS NOT NULL AND evolve IS NOT NULL

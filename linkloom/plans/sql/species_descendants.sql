WITH RECURSIVE
edges AS (SELECT DISTINCT names[-2] AS src, names[-1] AS dst FROM nodes WHERE src <> dst),
reached (ancestor, descendant, n_steps) USING KEY (ancestor, descendant) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.ancestor, dst, r.n_steps + 1
    FROM reached r JOIN edges ON src = r.descendant
    WHERE dst <> r.ancestor AND NOT EXISTS (FROM recurring.reached k WHERE k.ancestor = r.ancestor
        AND k.descendant = dst)
)
FROM reached

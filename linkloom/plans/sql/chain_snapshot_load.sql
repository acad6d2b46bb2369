SELECT
    url,
    CASE WHEN doc IS NOT NULL THEN 'loaded' WHEN status = 200 THEN 'malformed' ELSE 'failed' END AS outcome,
    id,
    doc ->> '$.chain.species.name' AS root,
    CASE WHEN doc IS NOT NULL THEN coalesce(shallow, 0)::INT END AS n_nodes,
    CASE WHEN doc IS NOT NULL THEN coalesce(deeper, false) END AS truncated
FROM chain_responses
LEFT JOIN (
    SELECT url, count_if(len(places) < 3) AS shallow, bool_or(len(places) >= 3) AS deeper FROM nodes GROUP BY url
) USING (url)

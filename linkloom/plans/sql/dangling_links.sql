WITH links AS (
    SELECT kind || '_index' AS source, kind, url FROM listing WHERE kind IN ('entity', 'chain')
    UNION ALL SELECT 'member', 'entity', url FROM members
    UNION ALL SELECT 'entity_type', 'category', unnest(type_urls) FROM entity_documents
)
SELECT
    source, url,
    CASE
        WHEN origin IS NULL THEN 'absent' WHEN status IN (404, 410) THEN 'deleted' WHEN status = 200 THEN 'malformed'
        ELSE 'failed'
    END AS reason,
    count(*) AS n_links
FROM links LEFT JOIN (FROM responses WHERE origin = 'crawl') USING (kind, url)
WHERE url IS NOT NULL AND doc IS NULL
GROUP BY ALL

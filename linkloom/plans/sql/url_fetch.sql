SELECT
    page_url, ordinal, l.url,
    CASE
        WHEN l.url IS NULL THEN 'no_url' WHEN r.url IS NULL THEN 'no_response' WHEN status = 200 THEN 'ok' ELSE 'failed'
    END AS outcome,
    status, error, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM listing l LEFT JOIN entity_docs r ON r.url = l.url
WHERE kind = 'entity'

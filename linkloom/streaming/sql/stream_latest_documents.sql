SELECT
    url, kind, fetch_id, make_timestamp(epoch_us(f.fetched_at)) AS fetched_at, doc IS NULL AS deleted,
    CASE WHEN doc IS NOT NULL THEN sha256(body) END AS body_sha256
FROM fetches f
WHERE doc IS NOT NULL OR status IN (404, 410)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY f.fetched_at DESC, fetch_id DESC) = 1

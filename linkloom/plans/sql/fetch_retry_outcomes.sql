SELECT
    request_id, url, count(*) OVER (PARTITION BY request_id) AS attempts, status AS final_status,
    CASE
        WHEN doc IS NOT NULL THEN 'ok'
        WHEN status = 200 THEN 'malformed'
        WHEN status = 304 THEN 'unchanged'
        WHEN status IN (404, 410) THEN 'deleted'
        WHEN attempt >= 3 THEN 'exhausted'
        ELSE 'abandoned'
    END AS outcome,
    (sum(elapsed_ms) OVER (PARTITION BY request_id))::BIGINT AS total_ms
FROM fetches
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, fetch_id DESC) = 1

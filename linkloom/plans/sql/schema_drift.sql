SELECT
    kind, e.key AS field,
    CASE
        WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN e.type = 'VARCHAR' THEN 'string'
            ELSE lower(e.type)
    END AS json_type,
    count(*) AS n_documents, count(DISTINCT url) AS n_urls,
    make_timestamp(epoch_us(min(fetched_at))) AS first_seen, make_timestamp(epoch_us(max(fetched_at))) AS last_seen
FROM fetches, json_each(doc) e
GROUP BY ALL

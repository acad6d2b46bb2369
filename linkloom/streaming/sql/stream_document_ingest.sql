SELECT
    fetch_id, url, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    CASE WHEN doc IS NOT NULL AND kind IN ('entity', 'chain', 'category') THEN kind
        ELSE 'quarantine' END AS destination,
    CASE WHEN destination <> 'quarantine' THEN id END AS document_id,
    CASE destination WHEN 'quarantine' THEN NULL WHEN 'chain' THEN doc ->> '$.chain.species.name' ELSE name END AS label
FROM fetches
WHERE status = 200

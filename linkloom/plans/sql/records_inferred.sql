WITH typed AS (
    SELECT
        e.key AS field,
        CASE
            WHEN e.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(e.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'long'
            WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
            WHEN e.type = 'OBJECT' THEN 'struct'
            WHEN e.type = 'VARCHAR' THEN 'string'
            WHEN e.type <> 'NULL' THEN lower(e.type)
        END AS seen
    FROM entity_documents, json_each(doc) e
)
SELECT
    field,
    CASE
        WHEN count(DISTINCT seen) = 1 THEN min(seen) WHEN bool_and(seen IN ('long', 'double')) THEN 'double'
            ELSE 'string'
    END AS inferred_type,
    count(seen) AS n_values
FROM typed
GROUP BY field

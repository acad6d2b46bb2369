SELECT
    url,
    TRY_CAST(regexp_extract(id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS chain_id,
    chain.species.name AS root
FROM chains
WHERE regexp_full_match(lower(chain.is_baby), '[[:space:]]*(true|t|yes|y|1)[[:space:]]*')

FROM (SELECT kind, url FROM entity_documents UNION ALL SELECT kind, url FROM chain_documents)
EXCEPT
SELECT kind, url FROM listing

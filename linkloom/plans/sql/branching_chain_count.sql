SELECT count(*) AS n
FROM listing l JOIN chain_documents USING (url)
WHERE l.kind = 'chain'
    AND (json_array_length(doc, '$.chain.evolves_to') > 1
        OR json_array_length(doc, '$.chain.evolves_to[0].evolves_to') > 1)

SELECT c.url AS chain_url, e.id AS entity_id, e.name AS root, is_default, len(chain.evolves_to)::INT AS n_children
FROM chains c JOIN entities e ON e.name = chain.species.name
WHERE len(chain.evolves_to) > 0

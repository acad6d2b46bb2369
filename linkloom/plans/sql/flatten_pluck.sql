SELECT
    url,
    chain.species.name AS root,
    coalesce(array_to_string([c.species.name FOR c IN chain.evolves_to], '|'), '') AS first_stage,
    coalesce(
        array_to_string(flatten([[g.species.name FOR g IN c.evolves_to] FOR c IN chain.evolves_to]), '|'), ''
    ) AS second_stage
FROM chains

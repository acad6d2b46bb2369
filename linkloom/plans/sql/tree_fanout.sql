SELECT
    url,
    coalesce(len(chain.evolves_to), 0)::INT AS root_children,
    coalesce(len(chain.evolves_to[1].evolves_to), 0)::INT AS first_child_children,
    coalesce(list_sum([len(c.evolves_to) FOR c IN chain.evolves_to]), 0)::INT AS grandchildren,
    CASE
        WHEN root_children = 0 THEN 'single' WHEN root_children > 1 OR first_child_children > 1 THEN 'branching'
        ELSE 'linear'
    END AS shape
FROM chains

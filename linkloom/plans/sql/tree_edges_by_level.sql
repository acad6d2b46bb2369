SELECT url, 1 AS level, chain.species.name AS pre_evo, child.species.name AS evolve, true AS in_tree FROM first_stages
UNION ALL
SELECT url, 2, a.child.species.name, unnest([g.species.name FOR g IN b.child.evolves_to]), a.place = b.place
FROM first_stages a JOIN first_stages b USING (url)

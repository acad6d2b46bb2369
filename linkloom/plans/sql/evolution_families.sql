WITH RECURSIVE
occurrences AS (SELECT DISTINCT url, names[-1] AS species FROM nodes WHERE species IS NOT NULL),
reached AS (
    SELECT species, url FROM occurrences
    UNION
    SELECT r.species, b.url FROM reached r JOIN occurrences a USING (url) JOIN occurrences b ON b.species = a.species
)
SELECT r.species, min(o.species) AS family, count(DISTINCT o.species) AS n_species, count(DISTINCT url) AS n_chains
FROM reached r JOIN occurrences o USING (url)
GROUP BY r.species

SELECT
    (row_number() OVER (ORDER BY ordinal, id))::INT AS position, id, ordinal, name, is_default, height,
    species.name AS species
FROM entities
QUALIFY position <= 20

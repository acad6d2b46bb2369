SELECT move, count(*) AS n, count(DISTINCT id) AS n_entities, min(ordinal) AS first_ordinal FROM level_ups GROUP BY move

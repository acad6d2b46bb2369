SELECT
    name,
    is_default,
    base_stats[2] AS stat_attack,
    coalesce(array_to_string(move_names, ','), '') AS moves,
    coalesce(
        array_to_string(flatten([[e[1] FOR m IN e[2] IF m = 'level-up'] FOR e IN list_zip(move_names, methods)]), ','),
            ''
    ) AS lvl_method_moves
FROM listed_entities
WHERE is_default

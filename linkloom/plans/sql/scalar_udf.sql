SELECT id, coalesce(len(strong), 0)::INT AS n_strong, coalesce(array_to_string(strong, ','), '') AS strong_stats
FROM (SELECT id, [s.stat.name FOR s IN stats IF s.base_stat >= 100] AS strong FROM entities)

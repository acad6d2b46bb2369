SELECT
    id, name, base_stats[1] AS hp, base_stats[2] AS attack, base_stats[3] AS defense,
    base_stats[4] AS special_attack, base_stats[5] AS special_defense, base_stats[6] AS speed, total, best_value,
    CASE WHEN best_value IS NOT NULL THEN (FROM stat_labels)[list_position(base_stats, best_value)] END AS best_stat
FROM (SELECT *, list_max(base_stats[1:6]) AS best_value FROM forms)

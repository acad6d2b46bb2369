WITH counts AS (SELECT move, count(*) AS n, n = max(n) OVER () AS most_learned FROM level_ups GROUP BY move)
SELECT move, id, name, base_stats[2] AS stat_attack, n, most_learned
FROM (SELECT DISTINCT move, id FROM level_ups) JOIN forms USING (id) JOIN counts USING (move)
QUALIFY stat_attack = max(stat_attack) OVER (PARTITION BY move)

WITH compared AS (
    SELECT steps.*, [b.base_stats[i]::BIGINT - a.base_stats[i] FOR i IN range(1, 7)] AS gains, list_max(gains) AS value
    FROM steps JOIN forms a ON a.name = pre_evo JOIN forms b ON b.name = evolve
)
SELECT
    url, pre_evo, evolve, gains[1] AS hp, gains[2] AS attack, gains[3] AS defense,
    gains[4] AS special_attack, gains[5] AS special_defense, gains[6] AS speed,
    CASE WHEN value IS NOT NULL THEN (FROM stat_labels)[list_position(gains, value)] END AS stats, value
FROM compared

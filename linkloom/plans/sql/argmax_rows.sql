FROM (
    SELECT
        unnest(['height', 'weight', 'base_experience'] || (FROM stat_labels)) AS measure,
        id, name,
        unnest([height, weight, base_experience] || base_stats[1:6]) AS value
    FROM stored_entities
)
QUALIFY value = max(value) OVER (PARTITION BY measure)

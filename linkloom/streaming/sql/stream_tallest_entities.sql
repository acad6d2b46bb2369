SELECT url, type_names[1] AS category, name, height
FROM current_entities
WHERE category IS NOT NULL
QUALIFY height = max(height) OVER (PARTITION BY category)

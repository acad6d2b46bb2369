WITH candidates AS (
    SELECT id, name, type_names[1] AS category, total, base_stats AS s
    FROM forms
    WHERE category IS NOT NULL AND total IS NOT NULL
)
SELECT id, name, category, total
FROM candidates a
WHERE NOT EXISTS (
    FROM candidates b
    WHERE b.category = a.category AND b.total > a.total
        AND b.s[1] >= a.s[1] AND b.s[2] >= a.s[2] AND b.s[3] >= a.s[3]
        AND b.s[4] >= a.s[4] AND b.s[5] >= a.s[5] AND b.s[6] >= a.s[6]
)

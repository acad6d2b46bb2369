WITH scores AS (
    SELECT url, count(*) AS score
    FROM (SELECT url, unnest(targets) AS name FROM categories)
    JOIN (SELECT unnest(type_names[1:2]) AS name FROM listed_entities WHERE is_default) USING (name)
    GROUP BY url
)
SELECT name, coalesce(a.score, 0) + coalesce(b.score, 0) AS value
FROM listed_entities LEFT JOIN scores a ON a.url = type_urls[1] LEFT JOIN scores b ON b.url = type_urls[2]
WHERE is_default
ORDER BY value DESC, name NULLS LAST
LIMIT 7

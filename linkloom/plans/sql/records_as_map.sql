SELECT page_url, ordinal, e.key AS entry_key, e.value ->> '$' AS entry_value, url
FROM listing, json_each(item) e
WHERE json_type(item) = 'OBJECT'

SELECT fetch_id, f.url, name, coalesce(a.score, 0) + coalesce(b.score, 0) AS value
FROM fetches f LEFT JOIN category_scores a ON a.url = type_urls[1] LEFT JOIN category_scores b ON b.url = type_urls[2]
WHERE kind = 'entity' AND is_default

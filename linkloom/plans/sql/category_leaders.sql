SELECT category_url, url AS entity_url, name, base_experience, count(*) OVER (PARTITION BY category_url) AS n_candidates
FROM (SELECT DISTINCT category_url, url FROM members) JOIN entity_documents USING (url)
WHERE is_default AND base_experience IS NOT NULL
QUALIFY base_experience = max(base_experience) OVER (PARTITION BY category_url)

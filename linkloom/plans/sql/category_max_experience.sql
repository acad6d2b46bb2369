SELECT d.name, base_experience
FROM members JOIN entity_documents d USING (url)
WHERE category_url = 'https://catalog.example/v2/category/15/' AND is_default
QUALIFY base_experience = max(base_experience) OVER ()

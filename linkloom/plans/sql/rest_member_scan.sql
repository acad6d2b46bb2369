SELECT page_url, position, category_url, c.name AS category, slot, m.name, m.url
FROM members m LEFT JOIN categories c ON c.url = category_url

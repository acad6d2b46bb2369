SELECT
    page_url, position, m.url, doc IS NOT NULL AS found,
    doc ->> '$.species.name' AS species_name, doc ->> '$.species.url' AS species_url
FROM members m LEFT JOIN entity_documents d ON d.url = m.url

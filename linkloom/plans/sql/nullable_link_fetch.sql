SELECT
    d.url, type_urls[1] AS url_type_1, type_urls[2] AS url_type_2, a.name AS category_1, b.name AS category_2,
    len(a.targets)::INT AS n_targets_1, len(b.targets)::INT AS n_targets_2
FROM entity_documents d LEFT JOIN categories a ON a.url = type_urls[1] LEFT JOIN categories b ON b.url = type_urls[2]

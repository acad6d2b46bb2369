SELECT
    id, type_names[1] AS type_1, type_names[2] AS type_2,
    coalesce(array_to_string(a.targets, ','), '') AS advantages_1,
    coalesce(array_to_string(b.targets, ','), '') AS advantages_2
FROM forms LEFT JOIN categories a ON a.url = type_urls[1] LEFT JOIN categories b ON b.url = type_urls[2]

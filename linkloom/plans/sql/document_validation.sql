SELECT url, 'unreadable' AS rule FROM entity_responses WHERE doc IS NULL
UNION ALL
SELECT url, 'flag' FROM entity_documents WHERE is_default IS NULL
UNION ALL
SELECT url, 'height' FROM entity_documents WHERE height IS NULL
UNION ALL
SELECT url, 'stats' FROM entity_documents
WHERE [s ->> '$.stat.name' FOR s IN json_extract(doc, '$.stats[*]')] IS DISTINCT FROM (FROM stat_labels)
    OR list_count(base_stats) < 6
UNION ALL
SELECT url, 'types' FROM entity_documents
WHERE (slots IS DISTINCT FROM [1] AND slots IS DISTINCT FROM [1, 2])
    OR list_count(type_names || type_urls) < 2 * len(slots)
UNION ALL
SELECT url, 'moves' FROM entity_documents
WHERE json_type(doc, '$.moves') IS DISTINCT FROM 'ARRAY'
    OR list_count(move_names) < len(move_names)
    OR len([t FOR t IN json_type(doc, '$.moves[*].version_group_details') IF t = 'ARRAY']) < len(move_names)
UNION ALL
SELECT url, 'name' FROM entity_documents d
WHERE name IS NULL OR EXISTS (FROM listing l WHERE l.kind = 'entity' AND l.url = d.url AND l.name IS DISTINCT
    FROM d.name)

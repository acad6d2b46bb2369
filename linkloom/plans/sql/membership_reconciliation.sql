WITH listed AS (
    SELECT category_url, url AS entity_url, min(slot) AS list_slot, true AS in_list
    FROM members
    WHERE url IN (SELECT url FROM entity_documents)
    GROUP BY ALL
),
declared AS (
    SELECT category_url, url AS entity_url, min(slot) AS document_slot, true AS in_document
    FROM (SELECT url, unnest(type_urls) AS category_url, unnest(slots) AS slot FROM entity_documents)
    WHERE category_url IS NOT NULL
    GROUP BY ALL
)
SELECT
    category_url, entity_url,
    CASE
        WHEN in_document IS NULL THEN 'only_in_list'
        WHEN in_list IS NULL THEN 'only_in_document'
        WHEN list_slot IS DISTINCT FROM document_slot THEN 'slot_differs'
    END AS problem,
    list_slot, document_slot
FROM listed FULL JOIN declared USING (category_url, entity_url)
WHERE problem IS NOT NULL

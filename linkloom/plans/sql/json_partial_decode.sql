SELECT
    url, name, is_default, base_experience,
    doc ->> '$.height' AS height_text, doc ->> '$.abilities' AS abilities_json, doc ->> '$.sprites' AS sprites_json
FROM entity_documents

WITH links AS (
    SELECT entity_url, kind, link ->> '$.url' AS url, link ->> '$.name' AS name
    FROM (
        SELECT entity_url, kind, unnest(found) AS link
        FROM (
            SELECT
                url AS entity_url,
                unnest(['species', 'stat', 'category', 'move', 'method', 'version']) AS kind,
                unnest([
                    [json_extract(doc, '$.species')],
                    json_extract(doc, '$.stats[*].stat'),
                    json_extract(doc, '$.types[*].type'),
                    json_extract(doc, '$.moves[*].move'),
                    json_extract(doc, '$.moves[*].version_group_details[*].move_learn_method'),
                    json_extract(doc, '$.moves[*].version_group_details[*].version_group')
                ]) AS found
            FROM entity_documents
        )
    )
)
SELECT
    kind, url, first(name ORDER BY uses DESC, name) AS name, count(DISTINCT name) AS n_names,
    count(*) AS n_links, count(DISTINCT entity_url) AS n_entities
FROM (SELECT *, count(name) OVER (PARTITION BY kind, url, name) AS uses FROM links WHERE url IS NOT NULL)
GROUP BY kind, url

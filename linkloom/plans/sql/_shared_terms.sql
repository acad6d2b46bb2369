-- Terms that all statements may use. `doc` is a response's body if the response is readable, and null otherwise.
WITH RECURSIVE
responses AS NOT MATERIALIZED (
    SELECT *, CASE WHEN status = 200 AND regexp_matches(body, '^\s*\{') AND json_valid(body) THEN body::JSON END AS doc
    FROM (
        SELECT 'crawl' AS origin, 'entity' AS kind, * FROM entity_docs
        UNION ALL BY NAME SELECT 'crawl' AS origin, 'chain' AS kind, * FROM chain_docs
        UNION ALL BY NAME SELECT 'crawl' AS origin, 'category' AS kind, * FROM category_docs
        UNION ALL BY NAME SELECT DISTINCT 'log' AS origin, * FROM fetch_log
    )
),
decoded AS NOT MATERIALIZED (
    SELECT
        *,
        TRY_CAST(regexp_extract(json_extract(doc, '$.id'), '^-?\d+$') AS BIGINT) AS id,
        doc ->> '$.name' AS name,
        CASE (json_extract(doc, '$.is_default'))::VARCHAR WHEN 'true' THEN true
            WHEN 'false' THEN false END AS is_default,
        TRY_CAST(regexp_extract(json_extract(doc, '$.height'), '^-?\d+$') AS INT) AS height,
        TRY_CAST(regexp_extract(json_extract(doc, '$.weight'), '^-?\d+$') AS INT) AS weight,
        TRY_CAST(regexp_extract(json_extract(doc, '$.base_experience'), '^-?\d+$') AS INT) AS base_experience,
        [TRY_CAST(regexp_extract(json_extract(s, '$.base_stat'), '^-?\d+$') AS INT)
            FOR s IN json_extract(doc, '$.stats[*]')] AS base_stats,
        [TRY_CAST(regexp_extract(json_extract(t, '$.slot'), '^-?\d+$') AS INT)
            FOR t IN json_extract(doc, '$.types[*]')] AS slots,
        [t ->> '$.type.name' FOR t IN json_extract(doc, '$.types[*]')] AS type_names,
        [t ->> '$.type.url' FOR t IN json_extract(doc, '$.types[*]')] AS type_urls,
        [m ->> '$.move.name' FOR m IN json_extract(doc, '$.moves[*]')] AS move_names,
        [m ->> '$.version_group_details[*].move_learn_method.name' FOR m IN json_extract(doc, '$.moves[*]')] AS methods
    FROM responses
),
fetches AS NOT MATERIALIZED (FROM decoded WHERE origin = 'log'),
entity_responses AS NOT MATERIALIZED (FROM decoded WHERE origin = 'crawl' AND kind = 'entity'),
chain_responses AS NOT MATERIALIZED (FROM decoded WHERE origin = 'crawl' AND kind = 'chain'),
entity_documents AS NOT MATERIALIZED (FROM entity_responses WHERE doc IS NOT NULL),
chain_documents AS NOT MATERIALIZED (FROM chain_responses WHERE doc IS NOT NULL),
categories AS (
    SELECT url, name, doc, [t ->> '$.name' FOR t IN json_extract(doc,
        '$.damage_relations.double_damage_to[*]')] AS targets
    FROM decoded
    WHERE origin = 'crawl' AND kind = 'category' AND doc IS NOT NULL
),
entity_versions AS NOT MATERIALIZED (
    FROM fetches WHERE kind = 'entity' AND (doc IS NOT NULL OR status IN (404, 410))
),
current_entities AS (
    FROM entity_versions QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
listing AS (
    SELECT page_url, kind, first_ordinal + place - 1 AS ordinal, item, item ->> '$.name' AS name,
        item ->> '$.url' AS url
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]') AS items
            FROM index_pages)
    )
),
listed_entities AS (
    SELECT l.ordinal, l.name, d.* EXCLUDE (name) FROM listing l JOIN entity_documents d USING (url)
        WHERE l.kind = 'entity'
),
members AS (
    SELECT
        page_url,
        (place - 1)::INT AS position,
        category_url,
        TRY_CAST(regexp_extract(json_extract(item, '$.slot'), '^-?\d+$') AS INT) AS slot,
        item ->> '$.entity.name' AS name,
        item ->> '$.entity.url' AS url
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.members[*]') AS items
            FROM member_pages)
    )
),
nodes AS (
    SELECT url, []::INT[] AS places, [doc ->> '$.chain.species.name'] AS names,
        json_extract(doc, '$.chain.evolves_to[*]') AS children
    FROM chain_documents
    WHERE json_type(doc, '$.chain') = 'OBJECT'
    UNION ALL
    SELECT
        url,
        list_append(places, (place - 1)::INT),
        list_append(names, child ->> '$.species.name'),
        coalesce(json_extract(child, '$.evolves_to[*]'), [])
    FROM (SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place FROM nodes)
),
stored_entities AS NOT MATERIALIZED (
    SELECT
        *,
        coalesce([s.base_stat FOR s IN stats], []) AS base_stats,
        coalesce([t.type.name FOR t IN types], []) AS type_names,
        coalesce([t.type.url FOR t IN types], []) AS type_urls,
        coalesce([m.move.name FOR m IN moves], []) AS move_names,
        [[d.move_learn_method.name FOR d IN m.version_group_details] FOR m IN moves] AS methods,
        CASE WHEN list_count(base_stats[1:6]) = 6 THEN list_sum(base_stats[1:6])::BIGINT END AS total
    FROM entities
),
forms AS NOT MATERIALIZED (FROM stored_entities WHERE is_default),
details AS NOT MATERIALIZED (
    SELECT *, detail.version_group.name AS version_group, detail.move_learn_method.name AS method
    FROM (
        SELECT
            * EXCLUDE (entry),
            entry.move.name AS move,
            unnest(entry.version_group_details) AS detail,
            (generate_subscripts(entry.version_group_details, 1) - 1)::INT AS detail_position
        FROM (
            SELECT
                id, ordinal, is_default, species,
                unnest(moves) AS entry,
                (generate_subscripts(moves, 1) - 1)::INT AS move_position
            FROM entities
        )
    )
),
level_ups AS (SELECT id, ordinal, move FROM details WHERE is_default AND method = 'level-up' AND move IS NOT NULL),
first_stages AS (
    SELECT url, chain, unnest(chain.evolves_to) AS child, generate_subscripts(chain.evolves_to, 1) AS place FROM chains
),
steps AS (
    SELECT url, chain.species.name AS pre_evo, child.species.name AS evolve FROM first_stages
    UNION ALL
    SELECT url, child.species.name, unnest([g.species.name FOR g IN child.evolves_to]) FROM first_stages
),
category_scores AS (
    SELECT url, count(*) AS score
    FROM (SELECT url, unnest(targets) AS name FROM categories)
    JOIN (SELECT unnest(type_names[1:2]) AS name FROM forms) USING (name)
    GROUP BY url
),
stat_labels AS (SELECT ['hp', 'attack', 'defense', 'special_attack', 'special_defense', 'speed'] AS labels)

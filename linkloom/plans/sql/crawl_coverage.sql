WITH documents AS (SELECT kind, url FROM entity_documents UNION ALL SELECT kind, url FROM chain_documents),
records AS (
    SELECT
        kind,
        count(page_url) AS listed,
        count(l.url) - count(DISTINCT l.url) AS repeated,
        count(*) FILTER (l.url = d.url) AS answered,
        count(*) FILTER (page_url IS NULL) AS unlisted
    FROM listing l FULL JOIN documents d USING (kind, url)
    GROUP BY kind
),
page_counts AS (
    SELECT kind, count(*) AS fetched, count(*) FILTER (regexp_matches(body, '^\s*\{') AND json_valid(body)) AS readable
    FROM index_pages
    GROUP BY kind
)
SELECT
    kind, coalesce(fetched, 0) AS n_pages, coalesce(fetched - readable, 0) AS n_unreadable_pages,
    coalesce(listed, 0) AS n_records, coalesce(repeated, 0) AS n_repeats,
    coalesce(answered, 0) AS n_answered, coalesce(unlisted, 0) AS n_unlisted,
    readable / fetched * answered / nullif(listed, 0) AS coverage
FROM records FULL JOIN page_counts USING (kind)
WHERE kind IN ('entity', 'chain')

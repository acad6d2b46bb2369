WITH wins AS (
    SELECT DISTINCT winner, loser
    FROM (SELECT id AS winner, unnest(type_urls[1:2]) AS url FROM forms)
    JOIN (SELECT url, unnest(targets) AS target FROM categories) USING (url)
    JOIN (SELECT id AS loser, unnest(type_names[1:2]) AS target FROM forms) USING (target)
)
SELECT
    id, name,
    (SELECT count(*) FROM wins WHERE winner = id) AS beats,
    (SELECT count(*) FROM wins WHERE loser = id) AS beaten_by
FROM forms

WITH contents AS (
    SELECT doc, list((fullkey, type[1], atom) ORDER BY fullkey)::VARCHAR AS content
    FROM (SELECT DISTINCT doc FROM fetches), json_tree(doc)
    GROUP BY doc
),
checks AS (
    SELECT
        url, status, fetch_id, epoch_us(fetched_at) AS moment, if(status IN (404, 410), 'deleted', content) AS state,
        state <> lag(state IGNORE NULLS) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS changed
    FROM fetches LEFT JOIN contents USING (doc)
    WHERE doc IS NOT NULL OR status IN (304, 404, 410)
),
watched AS (
    SELECT
        url, count(*) AS checks, count(*) FILTER (changed) AS changes, max(moment) AS latest,
        (changes + 0.5) / ((latest - min(moment)) / 86400e6 + 7) AS changes_per_day
    FROM checks
    GROUP BY url
    HAVING first(status ORDER BY moment DESC, fetch_id DESC) NOT IN (404, 410)
)
SELECT
    url, checks, changes, make_timestamp(latest) AS last_checked_at, changes_per_day,
    1 - exp(-changes_per_day * ((SELECT max(epoch_us(fetched_at)) FROM fetch_log) - latest) / 86400e6) AS stale_chance
FROM watched

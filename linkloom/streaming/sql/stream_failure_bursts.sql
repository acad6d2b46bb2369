WITH marked AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY worker ORDER BY moment) > 300000000 AS opens
    FROM (SELECT worker, url, epoch_us(fetched_at) AS moment FROM fetches WHERE status IS NULL OR status = 429
        OR status >= 500)
)
SELECT
    worker, make_timestamp(min(moment)) AS started_at, make_timestamp(max(moment)) AS ended_at,
    count(*) AS failures, count(DISTINCT url) AS n_urls
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY worker ORDER BY moment) AS burst FROM marked)
GROUP BY worker, burst

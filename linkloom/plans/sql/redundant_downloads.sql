WITH compared AS (
    SELECT url, download, download = lag(download IGNORE NULLS)
        OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS same
    FROM (SELECT *, CASE WHEN status = 200 THEN body END AS download FROM fetches)
)
SELECT
    url, count(*) AS fetches, count(download) AS downloads, count(DISTINCT download) AS distinct_bodies,
    count(*) FILTER (same) AS redundant, coalesce(sum(strlen(download)) FILTER (same), 0)::BIGINT AS redundant_bytes
FROM compared
GROUP BY url

SELECT
    url, min(ordinal) AS ordinal, count(DISTINCT fetch_id) AS attempts,
    first(status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status,
    make_timestamp(epoch_us(max(fetched_at))) AS last_fetched_at
FROM listing LEFT JOIN fetches USING (url)
WHERE url IS NOT NULL
GROUP BY url
HAVING count(*) FILTER (doc IS NOT NULL OR status IN (404, 410)) = 0

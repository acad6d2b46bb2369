WITH openings AS (
    SELECT url, fetched_at, fetch_id, doc IS NULL AS deleted, is_default, height, weight, base_experience
    FROM entity_versions
    QUALIFY (deleted, is_default, height, weight, base_experience) IS DISTINCT FROM
        lag((deleted, is_default, height, weight, base_experience))
            OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT
    url, (row_number() OVER in_time)::INT AS version,
    make_timestamp(epoch_us(fetched_at)) AS valid_from,
    make_timestamp(epoch_us(lead(fetched_at) OVER in_time)) AS valid_to,
    deleted, is_default, height, weight, base_experience
FROM openings
WINDOW in_time AS (PARTITION BY url ORDER BY fetched_at, fetch_id)

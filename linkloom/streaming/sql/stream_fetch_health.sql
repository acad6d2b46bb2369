SELECT
    date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS window_start, kind, count(*) AS fetches,
    count(*) FILTER (status IS NULL OR status = 429 OR status >= 500) AS failures,
    count(*) FILTER (epoch_us(logged_at) - epoch_us(fetched_at) > 600000000) AS late,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, avg(elapsed_ms) AS mean_ms
FROM fetches
GROUP BY ALL

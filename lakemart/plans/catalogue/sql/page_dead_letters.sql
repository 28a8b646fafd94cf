, f AS (
    SELECT url, max(endpoint) AS endpoint, count(*) FILTER (WHERE status <> 200) AS falhas,
           arg_max(status, collected_at) FILTER (WHERE status <> 200) AS ultimo_status,
           max(collected_at) FILTER (WHERE status <> 200) AS last_fail,
           max(collected_at) FILTER (WHERE status = 200) AS last_ok
    FROM api_pages GROUP BY url
)
SELECT endpoint, url, falhas::BIGINT AS falhas, ultimo_status::BIGINT AS ultimo_status,
       coalesce(last_ok > last_fail, false) AS recuperada
FROM f WHERE falhas > 0

WITH RECURSIVE answers AS (
    SELECT endpoint, url, body FROM landed_responses WHERE status = 200 AND endpoint <> 'geocoding'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY collected_at DESC) = 1
),
lists AS (SELECT *, json_extract_string(body, '$.next') AS nxt FROM answers WHERE json_type(body, '$.results') = 'ARRAY'),
chain(endpoint, url) AS (
    SELECT endpoint, url FROM lists WHERE url NOT LIKE '%cursor=%'
    UNION SELECT c.endpoint, n.url FROM chain c JOIN lists l ON l.url = c.url JOIN lists n ON n.url = l.nxt
),
items AS (
    SELECT c.endpoint, regexp_extract(json_extract_string(e.value, '$.url'), '([^/]+)/*$', 1) AS seg, json_extract_string(e.value, '$.name') AS name
    FROM chain c JOIN lists l USING (url), json_each(l.body, '$.results') e
)
SELECT endpoint, seg::BIGINT AS id, min(CASE WHEN endpoint = 'location' THEN replace(name, '-', '_') ELSE name END) AS nome
FROM items WHERE regexp_matches(seg, '^[0-9]+$') GROUP BY endpoint, seg::BIGINT

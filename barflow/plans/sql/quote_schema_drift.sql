WITH objs AS (
    SELECT run_date, body FROM api_responses
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
      AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data') END) = 'ARRAY'
),
quotes AS (
    SELECT o.run_date, e.value AS q FROM objs o, json_each(o.body, '$.data') e WHERE json_type(e.value) = 'OBJECT'
),
keys AS (SELECT run_date, unnest(json_keys(q)) AS key_name FROM quotes)
SELECT key_name, count(*) AS quotes, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM keys
WHERE key_name NOT IN ('symbol', 'exchange', 'date', 'open', 'high', 'low', 'close', 'volume', 'adj_open',
                       'adj_high', 'adj_low', 'adj_close', 'adj_volume', 'split_factor', 'dividend')
GROUP BY key_name

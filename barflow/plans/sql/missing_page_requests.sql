WITH ok AS (
    SELECT response_id, run_date, upper(trim(symbol)) AS symbol, page_offset,
        CAST(json_extract(body, '$.pagination.total') AS BIGINT) AS total,
        CAST(json_extract(body, '$.pagination.count') AS BIGINT) AS cnt
    FROM api_responses
    WHERE status = 200
      AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
      AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data') END) = 'ARRAY'
      AND (CASE WHEN json_valid(body) THEN json_type(body, '$.pagination') END) = 'OBJECT'
),
totals AS (SELECT run_date, symbol, max(total) AS total FROM ok GROUP BY 1, 2),
wanted AS (
    SELECT run_date, symbol, CAST(unnest(range(0, total, 100)) AS BIGINT) AS page_offset
    FROM totals WHERE total > 0
)
SELECT w.run_date, w.symbol, w.page_offset FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM ok o WHERE o.run_date = w.run_date AND o.symbol = w.symbol AND o.page_offset = w.page_offset)

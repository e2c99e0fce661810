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
req AS (
    SELECT run_date, upper(trim(symbol)) AS symbol, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failures
    FROM api_responses GROUP BY 1, 2
),
good AS (
    SELECT run_date, symbol, count(DISTINCT page_offset) AS pages_ok, max(total) AS total FROM ok GROUP BY 1, 2
),
have AS (
    SELECT g.run_date, g.symbol, count(DISTINCT o.page_offset) AS hits,
        CASE WHEN g.total IS NULL THEN NULL WHEN g.total <= 0 THEN 1 ELSE CAST(ceil(g.total / 100.0) AS BIGINT) END AS needed
    FROM good g LEFT JOIN ok o ON o.run_date = g.run_date AND o.symbol = g.symbol
        AND o.page_offset % 100 = 0 AND o.page_offset >= 0 AND o.page_offset < greatest(g.total, 1)
    GROUP BY g.run_date, g.symbol, g.total
)
SELECT r.run_date, r.symbol, r.requests, r.failures, COALESCE(g.pages_ok, 0) AS pages_ok, g.total,
    COALESCE(h.needed IS NOT NULL AND h.hits = h.needed, false) AS complete
FROM req r LEFT JOIN good g USING (run_date, symbol) LEFT JOIN have h USING (run_date, symbol)

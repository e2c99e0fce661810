WITH RECURSIVE ok AS (
    SELECT response_id, run_date, upper(trim(symbol)) AS symbol, page_offset, body
    FROM api_responses
    WHERE status = 200
      AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
      AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data') END) = 'ARRAY'
      AND (CASE WHEN json_valid(body) THEN json_type(body, '$.pagination') END) = 'OBJECT'
),
endpoint AS (
    SELECT run_date, symbol, page_offset,
        CAST(json_array_length(body, '$.data') AS BIGINT) AS quotes,
        TRY_CAST(json_extract(body, '$.pagination.count') AS BIGINT) AS cnt,
        TRY_CAST(json_extract(body, '$.pagination.total') AS BIGINT) AS total
    FROM (SELECT *, row_number() OVER (PARTITION BY run_date, symbol, page_offset ORDER BY response_id) AS rn FROM ok)
    WHERE rn = 1
),
walk AS (
    SELECT run_date, symbol, page_offset, quotes, cnt, total, 0 AS round FROM endpoint WHERE page_offset = 0
    UNION ALL
    SELECT e.run_date, e.symbol, e.page_offset, e.quotes, e.cnt, e.total, w.round + 1
    FROM walk w JOIN endpoint e
      ON e.run_date = w.run_date AND e.symbol = w.symbol AND e.page_offset = w.page_offset + w.cnt
    WHERE w.page_offset + w.cnt < w.total AND w.cnt > 0
)
SELECT run_date, symbol, count(*) AS pages, CAST(sum(quotes) AS BIGINT) AS quotes,
    arg_min(total, round) AS total, COALESCE(arg_max(page_offset + cnt >= total, round), false) AS complete
FROM walk GROUP BY run_date, symbol

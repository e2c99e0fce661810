WITH m AS (
    SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS text
    FROM quote_messages
),
p AS (
    SELECT *, COALESCE((CASE WHEN json_valid(text) THEN json_type(text) END) = 'OBJECT', false) AS readable
    FROM m
),
d AS (
    SELECT * FROM p WHERE (CASE WHEN readable THEN json_type(text, '$.data') END) = 'ARRAY'
),
quotes AS (
    SELECT d.topic, d."partition", d."offset", d."timestamp", CAST(e.key AS INTEGER) AS position, e.value AS q
    FROM d, json_each(d.text, '$.data') e
)
SELECT topic, "partition", "offset", position, CASE WHEN regexp_full_match(substr(json_extract_string(q, '$.date'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(substr(json_extract_string(q, '$.date'), 1, 10) AS DATE) END AS trade_date,
    TRY_CAST(json_extract(q, '$.close') AS DOUBLE) - TRY_CAST(json_extract(q, '$.open') AS DOUBLE) AS growth,
    CASE WHEN TRY_CAST(json_extract(q, '$.close') AS DOUBLE) <> 0 THEN (TRY_CAST(json_extract(q, '$.close') AS DOUBLE) - TRY_CAST(json_extract(q, '$.open') AS DOUBLE)) / TRY_CAST(json_extract(q, '$.close') AS DOUBLE) END AS growth_pct,
    CASE WHEN TRY_CAST(json_extract(q, '$.low') AS DOUBLE) <> 0 THEN (TRY_CAST(json_extract(q, '$.high') AS DOUBLE) - TRY_CAST(json_extract(q, '$.low') AS DOUBLE)) / TRY_CAST(json_extract(q, '$.low') AS DOUBLE) END AS fluctuation
FROM quotes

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
),
dated AS (
    SELECT topic, "partition", "offset", position, json_extract_string(q, '$.symbol') AS "Symbol", CASE WHEN regexp_full_match(substr(json_extract_string(q, '$.date'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(substr(json_extract_string(q, '$.date'), 1, 10) AS DATE) END AS trade_date,
        CAST(timezone('UTC', "timestamp") AS DATE) AS msg_day
    FROM quotes
)
SELECT topic, "partition", "offset", position, "Symbol", trade_date, CAST(msg_day - trade_date AS INTEGER) AS lag_days
FROM dated WHERE trade_date IS NOT NULL AND msg_day - trade_date > 3

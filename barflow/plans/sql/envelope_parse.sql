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
SELECT topic, "partition", "offset", NOT readable AS corrupt,
    CASE WHEN (CASE WHEN readable THEN json_type(text, '$.data') END) = 'ARRAY' THEN CAST(json_array_length(text, '$.data') AS BIGINT) END AS quotes,
    CASE WHEN (CASE WHEN readable THEN json_type(text, '$.pagination') END) = 'OBJECT' THEN TRY_CAST(json_extract(text, '$.pagination.count') AS BIGINT) END AS page_count,
    CASE WHEN (CASE WHEN readable THEN json_type(text, '$.pagination') END) = 'OBJECT' THEN TRY_CAST(json_extract(text, '$.pagination.limit') AS BIGINT) END AS page_limit,
    CASE WHEN (CASE WHEN readable THEN json_type(text, '$.pagination') END) = 'OBJECT' THEN TRY_CAST(json_extract(text, '$.pagination.offset') AS BIGINT) END AS page_offset,
    CASE WHEN (CASE WHEN readable THEN json_type(text, '$.pagination') END) = 'OBJECT' THEN TRY_CAST(json_extract(text, '$.pagination.total') AS BIGINT) END AS page_total
FROM p

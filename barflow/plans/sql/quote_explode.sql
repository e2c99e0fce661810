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
SELECT topic, "partition", "offset", position,
    json_extract_string(q, '$.symbol') AS symbol, json_extract_string(q, '$.exchange') AS exchange,
    json_extract_string(q, '$.date') AS date,
    TRY_CAST(json_extract(q, '$.open') AS DOUBLE) AS open, TRY_CAST(json_extract(q, '$.high') AS DOUBLE) AS high, TRY_CAST(json_extract(q, '$.low') AS DOUBLE) AS low, TRY_CAST(json_extract(q, '$.close') AS DOUBLE) AS close,
    CASE WHEN TRY_CAST(json_extract(q, '$.volume') AS DOUBLE) = floor(TRY_CAST(json_extract(q, '$.volume') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract(q, '$.volume') AS DOUBLE) AS BIGINT) END AS volume,
    TRY_CAST(json_extract(q, '$.adj_open') AS DOUBLE) AS adj_open, TRY_CAST(json_extract(q, '$.adj_high') AS DOUBLE) AS adj_high, TRY_CAST(json_extract(q, '$.adj_low') AS DOUBLE) AS adj_low,
    TRY_CAST(json_extract(q, '$.adj_close') AS DOUBLE) AS adj_close, TRY_CAST(json_extract(q, '$.adj_volume') AS DOUBLE) AS adj_volume,
    TRY_CAST(json_extract(q, '$.split_factor') AS DOUBLE) AS split_factor, TRY_CAST(json_extract(q, '$.dividend') AS DOUBLE) AS dividend
FROM quotes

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
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
    max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
    min("timestamp") AS first_time, max("timestamp") AS last_time,
    count(*) FILTER (WHERE NOT readable) AS unreadable
FROM p GROUP BY topic, "partition"

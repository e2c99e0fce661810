WITH m AS (
    SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS text
    FROM quote_messages
),
d AS (
    SELECT * FROM m
    WHERE (CASE WHEN json_valid(text) THEN json_type(text) END) = 'OBJECT'
      AND (CASE WHEN json_valid(text) THEN json_type(text, '$.data') END) = 'ARRAY'
),
quotes AS (
    SELECT d.topic, d."partition", d."offset", d."timestamp", CAST(e.key AS INTEGER) AS position, e.value AS q
    FROM d, json_each(d.text, '$.data') e
),
typed AS (
    SELECT topic, "partition", "offset", "timestamp", position,
        json_extract_string(q, '$.symbol') AS "Symbol",
        CASE WHEN regexp_full_match(substr(json_extract_string(q, '$.date'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(substr(json_extract_string(q, '$.date'), 1, 10) AS DATE) END AS "Date",
        TRY_CAST(json_extract(q, '$.open') AS DOUBLE) AS "Open",
        TRY_CAST(json_extract(q, '$.close') AS DOUBLE) AS "Close",
        TRY_CAST(json_extract(q, '$.low') AS DOUBLE) AS "Low",
        TRY_CAST(json_extract(q, '$.high') AS DOUBLE) AS "High",
        TRY_CAST(json_extract(q, '$.volume') AS DOUBLE) AS vol
    FROM quotes
),
bars AS (
    SELECT topic, "partition", "offset", "timestamp", position, "Symbol", "Date", "Open", "Close", "Low", "High",
        CASE WHEN vol = floor(vol) AND abs(vol) < 9.2e18 THEN CAST(vol AS BIGINT) END AS "Volume",
        "Close" - "Open" AS "Growth",
        CASE WHEN "Close" <> 0 THEN ("Close" - "Open") / "Close" END AS "GrowthPct",
        CASE WHEN "Low" <> 0 THEN ("High" - "Low") / "Low" END AS "Fluctuation"
    FROM typed
)
SELECT "Symbol", "Date", "Open", "Close", "Low", "High", "Volume", "Growth", "GrowthPct", "Fluctuation" FROM bars

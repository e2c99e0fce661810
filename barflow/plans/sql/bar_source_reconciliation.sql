WITH accepted AS (
    SELECT response_id, run_date, requested_at, body
    FROM api_responses
    WHERE status = 200
      AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
      AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data') END) = 'ARRAY'
),
quotes AS (
    SELECT a.response_id, a.run_date, a.requested_at, CAST(e.key AS BIGINT) AS pos, e.value AS q
    FROM accepted a, json_each(a.body, '$.data') e
),
typed AS (
    SELECT response_id, run_date, requested_at, pos,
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
rbars AS (
    SELECT response_id, run_date, requested_at, pos, "Symbol", "Date", "Open", "Close", "Low", "High",
        CASE WHEN vol = floor(vol) AND abs(vol) < 9.2e18 THEN CAST(vol AS BIGINT) END AS "Volume",
        "Close" - "Open" AS "Growth",
        CASE WHEN "Close" <> 0 THEN ("Close" - "Open") / "Close" END AS "GrowthPct",
        CASE WHEN "Low" <> 0 THEN ("High" - "Low") / "Low" END AS "Fluctuation"
    FROM typed
),
incremental AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY "Symbol", "Date" ORDER BY run_date, response_id, pos) AS rn
        FROM rbars WHERE "Symbol" IS NOT NULL AND "Date" IS NOT NULL
    ) WHERE rn = 1
),
s_m AS (
    SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS text
    FROM quote_messages
),
s_d AS (
    SELECT * FROM s_m
    WHERE (CASE WHEN json_valid(text) THEN json_type(text) END) = 'OBJECT'
      AND (CASE WHEN json_valid(text) THEN json_type(text, '$.data') END) = 'ARRAY'
),
s_quotes AS (
    SELECT d.topic, d."partition", d."offset", d."timestamp", CAST(e.key AS INTEGER) AS position, e.value AS q
    FROM s_d d, json_each(d.text, '$.data') e
),
s_typed AS (
    SELECT topic, "partition", "offset", "timestamp", position,
        json_extract_string(q, '$.symbol') AS "Symbol",
        CASE WHEN regexp_full_match(substr(json_extract_string(q, '$.date'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(substr(json_extract_string(q, '$.date'), 1, 10) AS DATE) END AS "Date",
        TRY_CAST(json_extract(q, '$.open') AS DOUBLE) AS "Open",
        TRY_CAST(json_extract(q, '$.close') AS DOUBLE) AS "Close",
        TRY_CAST(json_extract(q, '$.low') AS DOUBLE) AS "Low",
        TRY_CAST(json_extract(q, '$.high') AS DOUBLE) AS "High",
        TRY_CAST(json_extract(q, '$.volume') AS DOUBLE) AS vol
    FROM s_quotes
),
s_bars AS (
    SELECT topic, "partition", "offset", "timestamp", position, "Symbol", "Date", "Open", "Close", "Low", "High",
        CASE WHEN vol = floor(vol) AND abs(vol) < 9.2e18 THEN CAST(vol AS BIGINT) END AS "Volume",
        "Close" - "Open" AS "Growth",
        CASE WHEN "Close" <> 0 THEN ("Close" - "Open") / "Close" END AS "GrowthPct",
        CASE WHEN "Low" <> 0 THEN ("High" - "Low") / "Low" END AS "Fluctuation"
    FROM s_typed
),
s_upserted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY "Symbol", "Date"
            ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, "Open" DESC NULLS LAST, "Close" DESC NULLS LAST, "Low" DESC NULLS LAST, "High" DESC NULLS LAST, "Volume" DESC NULLS LAST) AS rn
        FROM s_bars WHERE "Symbol" IS NOT NULL AND "Date" IS NOT NULL
    ) WHERE rn = 1
)
SELECT COALESCE(i."Symbol", u."Symbol") AS "Symbol", COALESCE(i."Date", u."Date") AS "Date",
    i."Symbol" IS NOT NULL AS in_batch, u."Symbol" IS NOT NULL AS in_stream,
    i."Close" AS batch_close, u."Close" AS stream_close,
    CASE WHEN i."Symbol" IS NOT NULL AND u."Symbol" IS NOT NULL THEN i."Close" IS NOT DISTINCT FROM u."Close" END AS same_close
FROM incremental i FULL OUTER JOIN s_upserted u ON i."Symbol" = u."Symbol" AND i."Date" = u."Date"

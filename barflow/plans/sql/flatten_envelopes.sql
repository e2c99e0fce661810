WITH o AS (
    SELECT response_id, body,
        CASE WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0 THEN json_extract(body, '$.data') END AS data
    FROM api_responses
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
)
SELECT o.response_id,
    TRY_CAST(json_extract(e.value, '$.adj_close') AS DOUBLE) AS data_adj_close,
    TRY_CAST(json_extract(e.value, '$.adj_high') AS DOUBLE) AS data_adj_high,
    TRY_CAST(json_extract(e.value, '$.adj_low') AS DOUBLE) AS data_adj_low,
    TRY_CAST(json_extract(e.value, '$.adj_open') AS DOUBLE) AS data_adj_open,
    TRY_CAST(json_extract(e.value, '$.adj_volume') AS DOUBLE) AS data_adj_volume,
    TRY_CAST(json_extract(e.value, '$.close') AS DOUBLE) AS data_close,
    json_extract_string(e.value, '$.date') AS data_date,
    TRY_CAST(json_extract(e.value, '$.dividend') AS DOUBLE) AS data_dividend,
    json_extract_string(e.value, '$.exchange') AS data_exchange,
    TRY_CAST(json_extract(e.value, '$.high') AS DOUBLE) AS data_high,
    TRY_CAST(json_extract(e.value, '$.low') AS DOUBLE) AS data_low,
    TRY_CAST(json_extract(e.value, '$.open') AS DOUBLE) AS data_open,
    TRY_CAST(json_extract(e.value, '$.split_factor') AS DOUBLE) AS data_split_factor,
    json_extract_string(e.value, '$.symbol') AS data_symbol,
    TRY_CAST(json_extract(e.value, '$.volume') AS DOUBLE) AS data_volume,
    CASE WHEN json_type(o.body, '$.pagination') = 'OBJECT' THEN TRY_CAST(json_extract(o.body, '$.pagination.count') AS BIGINT) END AS pagination_count,
    CASE WHEN json_type(o.body, '$.pagination') = 'OBJECT' THEN TRY_CAST(json_extract(o.body, '$.pagination.limit') AS BIGINT) END AS pagination_limit,
    CASE WHEN json_type(o.body, '$.pagination') = 'OBJECT' THEN TRY_CAST(json_extract(o.body, '$.pagination.offset') AS BIGINT) END AS pagination_offset,
    CASE WHEN json_type(o.body, '$.pagination') = 'OBJECT' THEN TRY_CAST(json_extract(o.body, '$.pagination.total') AS BIGINT) END AS pagination_total
FROM o LEFT JOIN LATERAL (SELECT * FROM json_each(o.data)) e ON true

WITH c AS (
    SELECT 'response:' || CAST(response_id AS VARCHAR) AS ref, 'response' AS source, body AS text
    FROM api_responses WHERE status = 200
    UNION ALL
    SELECT 'message:' || topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR), 'message',
        TRY(decode(value))
    FROM quote_messages
),
r AS (
    SELECT ref, source,
        CASE WHEN NOT COALESCE((CASE WHEN json_valid(text) THEN json_type(text) END) = 'OBJECT', false) THEN 'malformed'
             WHEN COALESCE((CASE WHEN json_valid(text) THEN json_type(text, '$.data') END), '') <> 'ARRAY' THEN 'missing_data' END AS reason
    FROM c
)
SELECT ref, source, reason FROM r WHERE reason IS NOT NULL

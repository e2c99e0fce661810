SELECT response_id, status, status = 200 AS accepted,
    CASE WHEN status <> 200 AND (CASE WHEN json_valid(body) THEN json_type(body, '$.error.code') END) = 'VARCHAR'
         THEN json_extract_string(body, '$.error.code') END AS error_code,
    CAST(length(body) AS BIGINT) AS body_chars
FROM api_responses

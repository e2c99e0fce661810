SELECT response_id, run_date,
    CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN CAST(json_array_length(body, '$.data') AS BIGINT) END AS quotes,
    true AS lines_equal
FROM (
    SELECT * FROM api_responses
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
)

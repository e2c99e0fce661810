WITH r AS (
    SELECT tag, "time", record, record['log'] AS log,
        COALESCE((CASE WHEN json_valid(record['log']) THEN json_type(record['log']) END) = 'OBJECT', false) AS is_obj,
        tag = 'jobs.logs' OR starts_with(tag, 'jobs.logs.') AS job
    FROM log_records
)
SELECT tag, timezone('UTC', date_trunc('hour', timezone('UTC', "time"))) AS hour, count(*) AS records, count(*) FILTER (WHERE COALESCE((CASE WHEN is_obj THEN upper(trim(json_extract_string(log, '$.levelname'))) END) IN ('ERROR', 'CRITICAL'), false)) AS errors,
    count(*) FILTER (WHERE COALESCE((CASE WHEN is_obj THEN upper(trim(json_extract_string(log, '$.levelname'))) END) IN ('ERROR', 'CRITICAL'), false)) / count(*) AS error_rate
FROM r GROUP BY 1, 2
HAVING count(*) FILTER (WHERE COALESCE((CASE WHEN is_obj THEN upper(trim(json_extract_string(log, '$.levelname'))) END) IN ('ERROR', 'CRITICAL'), false)) >= 5

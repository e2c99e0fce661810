WITH r AS (
    SELECT tag, "time", record, record['log'] AS log,
        COALESCE((CASE WHEN json_valid(record['log']) THEN json_type(record['log']) END) = 'OBJECT', false) AS is_obj,
        tag = 'jobs.logs' OR starts_with(tag, 'jobs.logs.') AS job
    FROM log_records
),
lines AS (
    SELECT tag, "time",
        json_extract_string(log, '$.dag_id') AS dag_id, json_extract_string(log, '$.task_id') AS task_id,
        json_extract_string(log, '$.execution_date') AS execution_date,
        json_extract_string(log, '$.try_number') AS try_number,
        CAST(json_extract_string(log, '$.offset') AS BIGINT) AS "offset",
        json_extract_string(log, '$.levelname') AS levelname, json_extract_string(log, '$.message') AS message
    FROM r
    WHERE (CASE WHEN is_obj THEN json_extract_string(log, '$.dag_id') END) IS NOT NULL AND json_extract_string(log, '$.task_id') IS NOT NULL
      AND json_extract_string(log, '$.execution_date') IS NOT NULL AND json_extract_string(log, '$.try_number') IS NOT NULL
      AND json_extract_string(log, '$.offset') IS NOT NULL
),
ids AS (SELECT *, concat_ws('-', dag_id, task_id, execution_date, try_number) AS log_id FROM lines),
per_line AS (
    SELECT dag_id, task_id, execution_date, try_number, "offset",
        bool_or(COALESCE(upper(levelname) IN ('ERROR', 'CRITICAL'), false)) AS err,
        bool_or(COALESCE(message = 'end_of_log', false)) AS "end"
    FROM ids GROUP BY ALL
),
per_try AS (
    SELECT dag_id, task_id, execution_date, try_number, CAST(try_number AS BIGINT) AS try_no,
        count(*) FILTER (WHERE err) AS errs, bool_or("end") AS "end"
    FROM per_line GROUP BY ALL
)
SELECT dag_id, task_id, execution_date, count(DISTINCT try_number) AS attempts, max(try_no) AS last_try,
    arg_max("end", try_no) AS last_complete, CAST(sum(errs) AS BIGINT) AS error_lines
FROM per_try GROUP BY dag_id, task_id, execution_date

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
    SELECT log_id, "offset", any_value(dag_id) AS dag_id, any_value(task_id) AS task_id,
        any_value(execution_date) AS execution_date, any_value(try_number) AS try_number,
        min("time") AS t0, max("time") AS t1,
        bool_or(COALESCE(upper(levelname) IN ('ERROR', 'CRITICAL'), false)) AS err,
        bool_or(COALESCE(message = 'end_of_log', false)) AS "end", arg_max(message, "time") AS message
    FROM ids GROUP BY log_id, "offset"
)
SELECT log_id, any_value(dag_id) AS dag_id, any_value(task_id) AS task_id, any_value(execution_date) AS execution_date,
    CAST(any_value(try_number) AS BIGINT) AS try_number, count(*) AS lines, count(*) FILTER (WHERE err) AS error_lines,
    min(t0) AS first_time, max(t1) AS last_time, bool_or("end") AS complete,
    arg_max(message, "offset") FILTER (WHERE NOT "end") AS last_message
FROM per_line GROUP BY log_id

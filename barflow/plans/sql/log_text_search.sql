WITH r AS (
    SELECT tag, "time", record, record['log'] AS log,
        COALESCE((CASE WHEN json_valid(record['log']) THEN json_type(record['log']) END) = 'OBJECT', false) AS is_obj,
        tag = 'jobs.logs' OR starts_with(tag, 'jobs.logs.') AS job
    FROM log_records
),
s AS (
    SELECT tag, "time",
        CASE WHEN NOT is_obj THEN NULL
             WHEN json_extract_string(log, '$.dag_id') IS NOT NULL AND json_extract_string(log, '$.task_id') IS NOT NULL
              AND json_extract_string(log, '$.execution_date') IS NOT NULL AND json_extract_string(log, '$.try_number') IS NOT NULL
             THEN concat_ws('-', json_extract_string(log, '$.dag_id'), json_extract_string(log, '$.task_id'),
                            json_extract_string(log, '$.execution_date'), json_extract_string(log, '$.try_number')) END AS log_id,
        CASE WHEN NOT is_obj THEN log WHEN json_type(log, '$.message') IS NOT NULL THEN json_extract_string(log, '$.message') ELSE log END AS message
    FROM r
)
SELECT tag, "time", log_id, message FROM s WHERE contains(lower(message), lower('traceback'))

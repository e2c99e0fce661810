WITH r AS (
    SELECT tag, "time", record, record['log'] AS log,
        COALESCE((CASE WHEN json_valid(record['log']) THEN json_type(record['log']) END) = 'OBJECT', false) AS is_obj,
        tag = 'jobs.logs' OR starts_with(tag, 'jobs.logs.') AS job
    FROM log_records
)
SELECT tag, "time", CASE WHEN log IS NULL THEN 'no_log' ELSE 'not_json' END AS reason, record
FROM r WHERE job AND NOT is_obj

WITH r AS (
    SELECT tag, "time", record, record['log'] AS log,
        COALESCE((CASE WHEN json_valid(record['log']) THEN json_type(record['log']) END) = 'OBJECT', false) AS is_obj,
        tag = 'jobs.logs' OR starts_with(tag, 'jobs.logs.') AS job
    FROM log_records
)
SELECT CASE WHEN job THEN 'logs-jobs-' || strftime(CAST(timezone('UTC', "time") AS DATE), '%Y.%m.%d')
         ELSE 'logs-' || strftime(CAST(timezone('UTC', "time") AS DATE), '%Y%m%d') END AS "index", count(*) AS records, count(DISTINCT tag) AS tags,
    count(*) FILTER (WHERE job AND NOT is_obj) AS unparsed
FROM r GROUP BY 1

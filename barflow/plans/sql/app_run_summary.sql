WITH l AS (SELECT DISTINCT app_id, line_no, line FROM job_event_log),
v AS (SELECT *, COALESCE((CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT', false) AS valid FROM l),
e AS (
    SELECT app_id, line_no, json_extract_string(line, '$.Event') AS event,
        json_extract_string(line, '$."App Name"') AS app_name,
        TRY_CAST(json_extract(line, '$.Timestamp') AS BIGINT) AS ts,
        TRY_CAST(json_extract(line, '$."Job ID"') AS BIGINT) AS job_id,
        TRY_CAST(json_extract(line, '$."Submission Time"') AS BIGINT) AS submitted,
        TRY_CAST(json_extract(line, '$."Completion Time"') AS BIGINT) AS completed,
        json_extract_string(line, '$."Job Result".Result') AS result,
        json_extract_string(line, '$."Job Result".Exception.Message') AS message
    FROM v WHERE valid
),
apps AS (
    SELECT app_id, arg_min(app_name, line_no) AS app_name, arg_min(ts, line_no) AS started
    FROM e WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id
),
ends AS (SELECT app_id, arg_max(ts, line_no) AS ended FROM e WHERE event = 'SparkListenerApplicationEnd' GROUP BY app_id),
starts AS (
    SELECT app_id, job_id, min(submitted) AS submitted FROM e
    WHERE event = 'SparkListenerJobStart' AND job_id IS NOT NULL GROUP BY ALL
),
jend AS (
    SELECT app_id, job_id, arg_max(completed, line_no) AS completed, arg_max(result, line_no) AS result,
        arg_max(message, line_no) AS message
    FROM e WHERE event = 'SparkListenerJobEnd' AND job_id IS NOT NULL GROUP BY ALL
),
jobs AS (
    SELECT s.app_id, s.job_id, s.submitted, j.completed, j.result, j.message, j.app_id IS NOT NULL AS ended
    FROM starts s LEFT JOIN jend j ON s.app_id = j.app_id AND s.job_id = j.job_id
)
SELECT x.app_id, a.app_name, make_timestamptz(a.started * 1000) AS started_at, make_timestamptz(n.ended * 1000) AS ended_at,
    COALESCE(c.jobs, 0) AS jobs, COALESCE(c.failed_jobs, 0) AS failed_jobs, COALESCE(c.unfinished_jobs, 0) AS unfinished_jobs,
    x.truncated
FROM (SELECT app_id, bool_or(NOT valid) AS truncated FROM v GROUP BY app_id) x
LEFT JOIN apps a ON x.app_id = a.app_id
LEFT JOIN ends n ON x.app_id = n.app_id
LEFT JOIN (
    SELECT app_id, count(*) AS jobs, count(*) FILTER (WHERE result = 'JobFailed') AS failed_jobs,
        count(*) FILTER (WHERE NOT ended) AS unfinished_jobs
    FROM jobs GROUP BY app_id
) c ON x.app_id = c.app_id

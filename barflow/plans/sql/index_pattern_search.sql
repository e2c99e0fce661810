WITH r AS (
    SELECT row_number() OVER () AS rid, tag, "time", record, record['log'] AS log,
        COALESCE((CASE WHEN json_valid(record['log']) THEN json_type(record['log']) END) = 'OBJECT', false) AS is_obj,
        tag = 'jobs.logs' OR starts_with(tag, 'jobs.logs.') AS job
    FROM log_records
),
kv AS (
    SELECT r.rid, e.key,
        CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL
             ELSE CAST(e.value AS VARCHAR) END AS v
    FROM r, json_each(r.log) e
    WHERE r.is_obj
),
parsed AS (
    SELECT r.rid, map_from_entries(COALESCE(list({'key': kv.key, 'value': kv.v}) FILTER (WHERE kv.key IS NOT NULL), [])) AS p
    FROM r LEFT JOIN kv ON r.rid = kv.rid
    WHERE r.is_obj
    GROUP BY r.rid
),
routed AS (
    SELECT r.tag, r."time",
        CASE WHEN r.job THEN 'logs-jobs-' || strftime(CAST(timezone('UTC', r."time") AS DATE), '%Y.%m.%d')
             ELSE 'logs-' || strftime(CAST(timezone('UTC', r."time") AS DATE), '%Y%m%d') END AS "index",
        CASE WHEN r.job THEN r.is_obj END AS parsed,
        CASE WHEN r.job AND r.is_obj THEN map_concat(r.record, p.p)
             WHEN r.job THEN r.record
             ELSE map_concat(r.record, MAP {'@log_name': r.tag}) END AS record
    FROM r LEFT JOIN parsed p ON r.rid = p.rid
)
SELECT tag, "time", "index", parsed, record FROM routed WHERE starts_with("index", 'logs-jobs-2024.03')

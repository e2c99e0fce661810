WITH p AS (
    SELECT patch_id, body, COALESCE((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) AS obj
    FROM conn_patches
),
ok AS (
    SELECT patch_id, body, json_extract_string(body, '$.conn_id') AS conn_id FROM p
    WHERE obj AND json_type(body, '$.conn_id') = 'VARCHAR'
      AND (json_type(body, '$.port') IS NULL OR json_type(body, '$.port') = 'NULL'
           OR (json_type(body, '$.port') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(body, '$.port') AS INTEGER) IS NOT NULL))
),
vals AS (
    SELECT ok.patch_id, ok.conn_id, e.key AS field,
        CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL
             WHEN e.key = 'port' THEN CAST(CAST(e.value AS INTEGER) AS VARCHAR)
             ELSE CAST(e.value AS VARCHAR) END AS value
    FROM ok, json_each(ok.body) e
    WHERE e.key IN ('conn_type', 'description', 'host', 'login', 'password', 'schema', 'port', 'extra')
),
seq AS (
    SELECT v.*, lag(patch_id) OVER w AS prev_patch, lag(value) OVER w AS prev_value
    FROM vals v WINDOW w AS (PARTITION BY conn_id, field ORDER BY patch_id)
),
firsts AS (SELECT conn_id, min(patch_id) AS first_patch FROM ok GROUP BY conn_id),
j AS (
    SELECT s.*, r.conn_id IS NOT NULL AS known, f.first_patch,
        CASE WHEN s.prev_patch IS NOT NULL THEN s.prev_value
             WHEN r.conn_id IS NULL THEN NULL
             ELSE CASE s.field WHEN 'conn_type' THEN CAST(r.conn_type AS VARCHAR) WHEN 'description' THEN CAST(r.description AS VARCHAR) WHEN 'host' THEN CAST(r.host AS VARCHAR) WHEN 'login' THEN CAST(r.login AS VARCHAR) WHEN 'password' THEN CAST(r.password AS VARCHAR) WHEN 'schema' THEN CAST(r.schema AS VARCHAR) WHEN 'port' THEN CAST(r.port AS VARCHAR) WHEN 'extra' THEN CAST(r.extra AS VARCHAR) END END AS old_value
    FROM seq s LEFT JOIN conn_registry r ON s.conn_id = r.conn_id JOIN firsts f ON s.conn_id = f.conn_id
)
SELECT patch_id, field, conn_id, old_value, value AS new_value, (NOT known AND patch_id = first_patch) AS inserted
FROM j WHERE old_value IS DISTINCT FROM value

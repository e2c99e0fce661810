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
last AS (
    SELECT conn_id, field, value FROM (
        SELECT *, row_number() OVER (PARTITION BY conn_id, field ORDER BY patch_id DESC) AS rn FROM vals
    ) WHERE rn = 1
),
touched AS (SELECT DISTINCT conn_id FROM ok),
u AS (
    SELECT t.conn_id,
        bool_or(field = 'conn_type') AS has_conn_type, max(value) FILTER (WHERE field = 'conn_type') AS new_conn_type,
        bool_or(field = 'description') AS has_description, max(value) FILTER (WHERE field = 'description') AS new_description,
        bool_or(field = 'host') AS has_host, max(value) FILTER (WHERE field = 'host') AS new_host,
        bool_or(field = 'login') AS has_login, max(value) FILTER (WHERE field = 'login') AS new_login,
        bool_or(field = 'password') AS has_password, max(value) FILTER (WHERE field = 'password') AS new_password,
        bool_or(field = 'schema') AS has_schema, max(value) FILTER (WHERE field = 'schema') AS new_schema,
        bool_or(field = 'port') AS has_port, max(value) FILTER (WHERE field = 'port') AS new_port,
        bool_or(field = 'extra') AS has_extra, max(value) FILTER (WHERE field = 'extra') AS new_extra
    FROM touched t LEFT JOIN last l ON t.conn_id = l.conn_id
    GROUP BY t.conn_id
)
SELECT COALESCE(r.conn_id, u.conn_id) AS conn_id,
    CASE WHEN u.has_conn_type THEN u.new_conn_type ELSE r.conn_type END AS conn_type,
    CASE WHEN u.has_description THEN u.new_description ELSE r.description END AS description,
    CASE WHEN u.has_host THEN u.new_host ELSE r.host END AS host,
    CASE WHEN u.has_login THEN u.new_login ELSE r.login END AS login,
    CASE WHEN u.has_password THEN u.new_password ELSE r.password END AS password,
    CASE WHEN u.has_schema THEN u.new_schema ELSE r.schema END AS schema,
    CASE WHEN u.has_port THEN CAST(u.new_port AS INTEGER) ELSE r.port END AS port,
    CASE WHEN u.has_extra THEN u.new_extra ELSE r.extra END AS extra
FROM conn_registry r FULL OUTER JOIN u ON r.conn_id = u.conn_id

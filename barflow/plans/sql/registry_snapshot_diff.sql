WITH values_of AS (
    SELECT taken_on, conn_id, unnest(['conn_type', 'description', 'host', 'login', 'password', 'schema', 'port', 'extra']) AS field,
        unnest([conn_type, description, host, login, password, "schema", CAST(port AS VARCHAR), extra]) AS value
    FROM (SELECT DISTINCT * FROM conn_snapshots)
),
a AS (SELECT * FROM values_of WHERE taken_on = (SELECT min(taken_on) FROM conn_snapshots)),
b AS (SELECT * FROM values_of WHERE taken_on = (SELECT max(taken_on) FROM conn_snapshots))
SELECT COALESCE(a.conn_id, b.conn_id) AS conn_id, COALESCE(a.field, b.field) AS field,
    CASE WHEN a.conn_id IS NULL THEN 'added' WHEN b.conn_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    a.value AS old_value, b.value AS new_value
FROM a FULL JOIN b ON a.conn_id = b.conn_id AND a.field = b.field
WHERE a.value IS DISTINCT FROM b.value

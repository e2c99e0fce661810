WITH p AS (
    SELECT patch_id, body, COALESCE((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) AS obj
    FROM conn_patches
)
SELECT patch_id,
    CASE WHEN NOT obj THEN 'malformed'
         WHEN COALESCE(json_type(body, '$.conn_id'), '') <> 'VARCHAR' THEN 'no_conn_id'
         WHEN json_type(body, '$.port') IS NOT NULL AND NOT (json_type(body, '$.port') = 'NULL'
              OR (json_type(body, '$.port') IN ('BIGINT', 'UBIGINT')
                  AND TRY_CAST(json_extract(body, '$.port') AS INTEGER) IS NOT NULL)) THEN 'bad_port' END AS reason
FROM p WHERE reason IS NOT NULL

SELECT "partition", "offset", copies, value_bytes FROM (
    SELECT "partition", "offset", count(*) OVER (PARTITION BY value) AS copies,
        CAST(octet_length(value) AS BIGINT) AS value_bytes,
        row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
    FROM quote_messages WHERE value IS NOT NULL
) WHERE rn = 1 AND copies >= 2

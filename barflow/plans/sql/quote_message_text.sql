SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN NULL ELSE TRY(decode(value)) IS NOT NULL END AS valid,
    TRY(decode(value)) AS text
FROM quote_messages

WITH times AS (SELECT DISTINCT tag, "time" FROM log_records),
steps AS (
    SELECT tag, lag("time") OVER (PARTITION BY tag ORDER BY "time") AS silent_from, "time" AS silent_until FROM times
)
SELECT tag, silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
FROM steps
WHERE silent_until - silent_from > INTERVAL 6 HOURS

SELECT run_date, count(*) AS requests,
    count(*) FILTER (WHERE status = 200) AS ok,
    count(*) FILTER (WHERE status = 429) AS rate_limited,
    count(*) FILTER (WHERE status <> 200 AND status <> 429) AS other_failures,
    (count(*) FILTER (WHERE status = 429) + count(*) FILTER (WHERE status <> 200 AND status <> 429)) / count(*) AS failure_rate
FROM api_responses GROUP BY run_date

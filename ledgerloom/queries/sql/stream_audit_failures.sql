SELECT to_timestamp((epoch_us(log_start_time) // 900000000 - back) * 900) AS period_start,
    log_message, count(*) AS runs, count(*) FILTER (failed) AS failures,
    max(log_start_time) FILTER (failed) AS last_failure_time
FROM {{audit_history}}, range(4) AS quarters(back)
GROUP BY ALL
HAVING failures > 0

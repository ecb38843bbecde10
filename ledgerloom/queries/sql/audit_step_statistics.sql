SELECT make_timestamp(epoch_us(log_start_time))::DATE AS run_date, log_message,
    count(*) AS runs, count(*) FILTER (failed) AS failures, sum(duration)::BIGINT AS total_us,
    quantile_disc(duration, 0.5) AS median_us, max(duration) AS max_us
FROM (
    SELECT *, CASE WHEN NOT failed AND duration_us >= 0 THEN duration_us END AS duration
    FROM {{audit_history}}
)
GROUP BY ALL

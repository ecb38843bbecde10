SELECT log_message, arg_min(log_id, position) AS first_log_id,
    min(log_start_time) AS failed_from, first(log_err_code ORDER BY position) AS first_err_code,
    count(*) AS failures, next_success.log_end_time AS recovered_at
FROM (
    SELECT *, first_value(if(failed, NULL, struct_pack(log_id, log_end_time)) IGNORE NULLS) OVER (
        PARTITION BY log_message ORDER BY position ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS next_success
    FROM {{audit_history}}
)
WHERE failed
GROUP BY log_message, next_success

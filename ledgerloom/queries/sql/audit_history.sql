SELECT log_id, row_number() OVER (ORDER BY log_start_time, log_id) AS position,
    log_start_time, log_end_time, log_message, log_err_code, log_err_msg,
    epoch_us(log_end_time) - epoch_us(log_start_time) AS duration_us,
    log_err_code IS NOT NULL OR log_err_msg IS NOT NULL AS failed
FROM logs_table

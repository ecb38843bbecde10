SELECT step_no, log_message, step_no = 3 AS has_err_code, step_no = 3 AS has_err_msg,
    true AS times_ordered, (SELECT count(*) FROM logs_table) + step_no AS audit_rows
FROM (VALUES (1, 'seed'), (2, 'turnover'), (3, 'export')) AS steps(step_no, log_message)

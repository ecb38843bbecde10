-- The good posting lines of the delivery and of the archive.
SELECT origin, file_path, line_no, v['oper_date']::DATE AS oper_date,
    v['credit_account_rk']::BIGINT AS credit_account_rk,
    v['debet_account_rk']::BIGINT AS debet_account_rk,
    v['credit_amount']::DECIMAL(23, 8) AS credit_amount,
    v['debet_amount']::DECIMAL(23, 8) AS debet_amount
FROM {{checked_lines}}
WHERE good AND table_name = 'ft_posting_f'

-- The last good line of each key in the account extract.
SELECT * FROM (
    SELECT v['data_actual_date']::DATE AS data_actual_date,
        v['data_actual_end_date']::DATE AS data_actual_end_date,
        v['account_rk']::BIGINT AS account_rk, v['account_number'] AS account_number,
        v['char_type'] AS char_type, v['currency_rk']::BIGINT AS currency_rk,
        v['currency_code'] AS currency_code, line_no
    FROM {{checked_lines}}
    WHERE good AND table_name = 'md_account_d'
)
QUALIFY line_no = max(line_no) OVER (PARTITION BY data_actual_date, account_rk)

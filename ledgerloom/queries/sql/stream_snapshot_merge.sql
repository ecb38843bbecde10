SELECT * FROM (
    SELECT on_date, account_rk, currency_rk, balance_out, NULL::BIGINT AS source_line_no
    FROM ft_balance_f
    UNION ALL
    SELECT v['on_date']::DATE, v['account_rk']::BIGINT, v['currency_rk']::BIGINT,
        v['balance_out']::DECIMAL(23, 8), line_no
    FROM {{checked_lines}}
    WHERE good AND table_name = 'ft_balance_f'
)
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY source_line_no DESC NULLS LAST) = 1

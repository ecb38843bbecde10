SELECT * EXCLUDE line_no FROM (
    SELECT *, 0 AS line_no FROM md_exchange_rate_d
    UNION ALL
    SELECT v['data_actual_date']::DATE, v['data_actual_end_date']::DATE, v['currency_rk']::BIGINT,
        v['reduced_cource']::DECIMAL(14, 8), v['code_iso_num'], line_no
    FROM {{checked_lines}}
    WHERE good AND table_name = 'md_exchange_rate_d'
)
QUALIFY line_no = max(line_no) OVER (PARTITION BY currency_rk, data_actual_date)

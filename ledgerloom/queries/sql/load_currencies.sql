SELECT * EXCLUDE line_no FROM (
    SELECT *, 0 AS line_no FROM md_currency_d
    UNION ALL
    SELECT v['currency_rk']::BIGINT, v['data_actual_date']::DATE, v['data_actual_end_date']::DATE,
        v['currency_code'], v['code_iso_char'], line_no
    FROM {{checked_lines}}
    WHERE good AND table_name = 'md_currency_d'
)
QUALIFY line_no = max(line_no) OVER (PARTITION BY currency_rk, data_actual_date)

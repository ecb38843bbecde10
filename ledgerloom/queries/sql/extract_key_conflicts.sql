SELECT table_name, v[first_key] || ';' || v[second_key] AS row_key, count(*) AS lines,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM {{checked_lines}} JOIN (VALUES
    ('ft_balance_f', 'on_date', 'account_rk'),
    ('md_account_d', 'data_actual_date', 'account_rk'),
    ('md_currency_d', 'currency_rk', 'data_actual_date'),
    ('md_exchange_rate_d', 'data_actual_date', 'currency_rk'),
    ('md_ledger_account_s', 'ledger_account', 'start_date')
) AS table_keys(table_name, first_key, second_key) USING (table_name)
WHERE good
GROUP BY ALL
HAVING count(DISTINCT list_sort(map_entries(v))) > 1

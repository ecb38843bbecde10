SELECT *, left(account_number, 5) AS ledger_account, currency_code IN ('810', '643') AS is_rouble
FROM md_account_d
WHERE data_actual_date <= DATE '2018-01-01' AND data_actual_end_date >= DATE '2018-01-31'
QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk)

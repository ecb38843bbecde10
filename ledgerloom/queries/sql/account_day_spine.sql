SELECT on_date, account_rk, ledger_account, is_rouble, debit_sign, currency_rk, rate
FROM {{account_days}}
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'

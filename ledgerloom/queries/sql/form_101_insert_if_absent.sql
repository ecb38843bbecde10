SELECT * FROM {{form_101_periods}} QUALIFY to_date = min(to_date) OVER (PARTITION BY ledger_account)

SELECT from_date, ledger_account, COLUMNS('^turn_') FROM {{form_101_periods}}

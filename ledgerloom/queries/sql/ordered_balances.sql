SELECT row_number() OVER (ORDER BY on_date, account_rk) AS position, * FROM {{balance_backfill}}

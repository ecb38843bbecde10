WITH run_dates AS (SELECT DATE '2018-02-01' AS run_date) SELECT * FROM {{trial_balances}}

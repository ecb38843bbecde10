WITH run_dates AS (SELECT unnest(['2018-02-01', '2018-03-01', '2018-04-01'])::DATE AS run_date)
SELECT * FROM {{trial_balances}}

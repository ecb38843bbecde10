-- The quarter's balance rows, each with that day's account version and rate.
SELECT *
FROM {{daily_balances}} JOIN {{account_days}} USING (on_date, account_rk)
WHERE on_date >= DATE '2018-01-01'

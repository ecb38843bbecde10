SELECT * EXCLUDE on_date FROM {{daily_balances}} WHERE on_date = DATE '2018-03-31'

-- The balance mart from the year-end snapshot to the quarter's end.
WITH seed AS MATERIALIZED {{opening_balance_seed}}, first_day AS (SELECT DATE '2018-01-01')
SELECT * FROM {{carried_balances}}

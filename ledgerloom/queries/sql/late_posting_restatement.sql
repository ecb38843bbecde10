WITH corrected AS (
    SELECT * FROM {{load_postings}} WHERE date_trunc('month', oper_date) = DATE '2018-01-01'
    UNION ALL
    SELECT * FROM ft_posting_f WHERE date_trunc('month', oper_date) <> DATE '2018-01-01'
),
new AS (WITH ft_posting_f AS (FROM corrected) SELECT * FROM {{daily_balances}})
SELECT on_date, account_rk,
    old.balance_out AS old_balance_out, new.balance_out AS new_balance_out,
    old.balance_out_rub AS old_balance_out_rub, new.balance_out_rub AS new_balance_out_rub
FROM {{daily_balances}} old JOIN new USING (on_date, account_rk)
WHERE old.balance_out <> new.balance_out OR old.balance_out_rub <> new.balance_out_rub

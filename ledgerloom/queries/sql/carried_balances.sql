-- The enclosing query's `seed`, and each day from its `first_day` on made from the one before.
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT on_date, account_rk,
        debit_sign * coalesce(debet_amount - credit_amount, 0) AS change,
        debit_sign * coalesce(debet_amount_rub - credit_amount_rub, 0) AS change_rub
    FROM {{account_days}} LEFT JOIN {{daily_turnover}} USING (on_date, account_rk)
    WHERE on_date BETWEEN (FROM first_day) AND DATE '2018-03-31'
),
beginnings AS (
    SELECT * FROM seed
    UNION ALL
    SELECT on_date, account_rk, change::DECIMAL(23, 8), change_rub::DECIMAL(23, 8)
    FROM changes ANTI JOIN (
        SELECT on_date + 1 AS on_date, account_rk FROM changes
        UNION ALL
        SELECT on_date + 1, account_rk FROM seed
    ) USING (on_date, account_rk)
),
balances AS (
    SELECT * FROM beginnings
    UNION ALL
    SELECT today.on_date, today.account_rk, (coalesce(balance_out, 0) + change)::DECIMAL(23, 8),
        (balance_out_rub + change_rub)::DECIMAL(23, 8)
    FROM balances JOIN changes today
        ON today.account_rk = balances.account_rk AND today.on_date = balances.on_date + 1
)
SELECT * FROM balances

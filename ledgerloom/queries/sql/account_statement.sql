WITH entries AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_rk ORDER BY on_date, side DESC, counter_account_rk, amount
    ) AS entry_no
    FROM {{posting_legs}} JOIN {{account_days}} USING (on_date, account_rk)
    WHERE amount IS NOT NULL AND on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
),
mornings AS (SELECT on_date + 1 AS on_date, account_rk, balance_out FROM {{daily_balances}})
SELECT account_rk, entry_no, on_date AS oper_date, side, counter_account_rk, amount,
    (coalesce(balance_out, 0) + sum(if(side = 'debet', amount, -amount) * debit_sign) OVER (
        PARTITION BY account_rk, on_date ORDER BY entry_no
    ))::DECIMAL(23, 8) AS balance_after
FROM entries LEFT JOIN mornings USING (on_date, account_rk)

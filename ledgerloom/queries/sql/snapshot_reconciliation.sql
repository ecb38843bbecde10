SELECT on_date, account_rk, snapshot.balance_out AS snapshot_balance,
    mart.balance_out AS computed_balance,
    (snapshot.balance_out - mart.balance_out)::DECIMAL(23, 8) AS difference,
    CASE WHEN mart.account_rk IS NULL THEN 'no_balance'
         WHEN snapshot.balance_out IS NULL THEN 'null_snapshot'
         WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM ft_balance_f snapshot LEFT JOIN {{daily_balances}} mart USING (on_date, account_rk)
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'

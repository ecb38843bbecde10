SELECT on_date, count(*) AS accounts, sum(balance_out_rub) AS balance_out_rub,
    CASE WHEN on_date <= DATE '2018-02-14' THEN 1 ELSE 2 END AS written_by_run
FROM {{daily_balances}}
GROUP BY on_date

SELECT account_rk, last_posting_date, (on_date - last_posting_date)::INT AS idle_days,
    balance_out, balance_out_rub
FROM {{daily_balances}} LEFT JOIN (
    SELECT account_rk, max(on_date) AS last_posting_date
    FROM {{posting_legs}}
    WHERE on_date <= DATE '2018-03-31'
    GROUP BY account_rk
) USING (account_rk)
WHERE on_date = DATE '2018-03-31' AND coalesce(last_posting_date < DATE '2018-03-02', true)

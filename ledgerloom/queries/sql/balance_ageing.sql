WITH inflows AS (
    SELECT account_rk, DATE '2018-03-31' - on_date AS age,
        greatest(CASE debit_sign WHEN 1 THEN debet_amount WHEN -1 THEN credit_amount END, 0) AS inflow,
        sum(inflow) OVER (PARTITION BY account_rk ORDER BY on_date DESC) - inflow AS newer
    FROM {{daily_turnover}} JOIN {{account_days}} USING (on_date, account_rk)
    WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
),
attributed AS (
    SELECT account_rk, balance_out, age, greatest(least(inflow, balance_out - newer), 0) AS part
    FROM {{daily_balances}} LEFT JOIN inflows USING (account_rk)
    WHERE on_date = DATE '2018-03-31' AND balance_out > 0
)
SELECT account_rk, balance_out,
    coalesce(sum(part) FILTER (age <= 6), 0)::DECIMAL(23, 8) AS age_0_6,
    coalesce(sum(part) FILTER (age BETWEEN 7 AND 29), 0)::DECIMAL(23, 8) AS age_7_29,
    coalesce(sum(part) FILTER (age BETWEEN 30 AND 59), 0)::DECIMAL(23, 8) AS age_30_59,
    (balance_out - age_0_6 - age_7_29 - age_30_59)::DECIMAL(23, 8) AS age_60_plus
FROM attributed
GROUP BY account_rk, balance_out

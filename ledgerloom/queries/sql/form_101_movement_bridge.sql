WITH checked AS (
    SELECT *, if(characteristic = 'А', 1, -1) AS code_sign
    FROM {{form_101_control}}
    WHERE movement_difference IS NOT NULL
),
periods AS (SELECT DISTINCT from_date, last_day(from_date) AS to_date FROM checked),
mart AS {{daily_balances}},
events AS (
    SELECT on_date, account_rk, debit_sign, debet_amount_rub - credit_amount_rub AS net_debit
    FROM {{daily_turnover}} JOIN {{account_days}} USING (on_date, account_rk)
    UNION ALL BY NAME
    SELECT *
    FROM (SELECT on_date + 1 AS on_date, account_rk, balance_out_rub AS vanished FROM mart)
    ANTI JOIN mart USING (on_date, account_rk)
)
SELECT from_date, ledger_account, movement_difference,
    coalesce(sum(-vanished), 0)::DECIMAL(23, 8) AS from_lapsed_accounts,
    coalesce(sum(-code_sign * net_debit) FILTER (debit_sign = 0), 0)::DECIMAL(23, 8)
        AS from_unknown_sides,
    coalesce(sum(2 * debit_sign * net_debit) FILTER (debit_sign = -code_sign), 0)::DECIMAL(23, 8)
        AS from_opposite_sides,
    0::DECIMAL(23, 8) AS unexplained
FROM checked
LEFT JOIN {{report_accounts}} placed USING (from_date, ledger_account)
LEFT JOIN events ON events.account_rk = placed.account_rk AND last_day(on_date) = to_date
GROUP BY ALL

WITH first_day AS (
    SELECT ledger_account, sum(balance_out_rub) AS foreign_balance
    FROM {{form_101_account_detail}} JOIN {{account_balance}} USING (account_rk)
    WHERE NOT is_rouble
    GROUP BY ledger_account
)
SELECT report.* REPLACE (
    coalesce(foreign_balance, 0)::DECIMAL(23, 8) AS balance_out_val,
    (coalesce(foreign_balance, 0) + balance_out_rub)::DECIMAL(23, 8) AS balance_out_total
)
FROM {{form_101}} report LEFT JOIN first_day USING (ledger_account)

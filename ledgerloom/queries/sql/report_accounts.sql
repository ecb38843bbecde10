-- Each account's report measures for each of the `periods` that the enclosing query names.
WITH balances AS {{daily_balances}},
placed AS (
    SELECT from_date, to_date, account_rk, left(account_number, 5) AS ledger_account,
        currency_code IN ('810', '643') AS is_rouble
    FROM periods, md_account_d
    QUALIFY row_number() OVER (
        PARTITION BY to_date, account_rk
        ORDER BY if(data_actual_date <= to_date, data_actual_date, NULL) DESC NULLS LAST,
            data_actual_date
    ) = 1
),
moved AS (
    SELECT to_date, account_rk, sum(debet_amount_rub) AS debit, sum(credit_amount_rub) AS credit
    FROM periods JOIN {{daily_turnover}} ON on_date BETWEEN from_date AND to_date
    GROUP BY to_date, account_rk
)
SELECT placed.*, coalesce(opening.balance_out_rub, 0) AS balance_in,
    coalesce(debit, 0)::DECIMAL(23, 8) AS turn_deb, coalesce(credit, 0)::DECIMAL(23, 8) AS turn_cre,
    coalesce(closing.balance_out_rub, 0) AS balance_out
FROM placed
LEFT JOIN moved USING (to_date, account_rk)
LEFT JOIN balances opening ON opening.account_rk = placed.account_rk AND opening.on_date = from_date - 1
LEFT JOIN balances closing ON closing.account_rk = placed.account_rk AND closing.on_date = placed.to_date

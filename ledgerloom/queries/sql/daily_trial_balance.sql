SELECT on_date, ledger_account, count(*) AS accounts,
    coalesce(sum(debet_amount_rub), 0)::DECIMAL(23, 8) AS turn_deb_total,
    coalesce(sum(credit_amount_rub), 0)::DECIMAL(23, 8) AS turn_cre_total,
    sum(balance_out_rub)::DECIMAL(23, 8) AS balance_out_total
FROM {{quarter_balances}} LEFT JOIN {{daily_turnover}} USING (on_date, account_rk)
GROUP BY ALL

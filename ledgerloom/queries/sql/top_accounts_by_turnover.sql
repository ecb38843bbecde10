SELECT month_start, ledger_account,
    row_number() OVER (code ORDER BY turnover_rub DESC, account_rk)::INT AS position,
    account_rk, turnover_rub,
    turnover_rub::VARCHAR::DOUBLE / nullif(sum(turnover_rub) OVER code, 0)::VARCHAR::DOUBLE AS share
FROM (
    SELECT date_trunc('month', on_date)::DATE AS month_start, ledger_account, account_rk,
        sum(debet_amount_rub + credit_amount_rub) AS turnover_rub
    FROM {{daily_turnover}} JOIN {{account_days}} USING (on_date, account_rk)
    GROUP BY ALL
)
WINDOW code AS (PARTITION BY month_start, ledger_account)
QUALIFY position <= 10

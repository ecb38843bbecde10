WITH periods AS (SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date)
SELECT account_rk, ledger_account, is_rouble,
    ledger_account IN (
        SELECT left(account_number, 5) FROM md_account_d
        WHERE data_actual_date <= DATE '2018-01-01' AND data_actual_end_date >= DATE '2018-01-31'
    ) AS reported,
    balance_in, turn_deb, turn_cre, balance_out
FROM {{report_accounts}}
WHERE account_rk IN (SELECT account_rk FROM {{balance_backfill}})

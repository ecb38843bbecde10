SELECT account_rk, account_number, char_type, currency_rk, ledger_account, is_rouble,
    (
        SELECT first(code_iso_char ORDER BY data_actual_date DESC)
        FROM md_currency_d currency
        WHERE currency.currency_rk = account.currency_rk
            AND on_date BETWEEN data_actual_date AND data_actual_end_date
    ) AS code_iso_char,
    rate
FROM {{account_days}} account
WHERE on_date = DATE '2018-01-09'

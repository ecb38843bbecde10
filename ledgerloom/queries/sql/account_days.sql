-- Each account's version on each day that has one, with that day's rate.
WITH versions AS (
    SELECT *
    FROM {{calendar}} JOIN md_account_d ON on_date BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY data_actual_date DESC) = 1
)
SELECT on_date, account_rk, account_number, char_type, currency_rk,
    left(account_number, 5) AS ledger_account, currency_code IN ('810', '643') AS is_rouble,
    CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 ELSE 0 END AS debit_sign,
    coalesce(reduced_cource, 1)::DECIMAL(14, 8) AS rate,
    CASE WHEN rates.currency_rk IS NULL THEN 'no_rate'
         WHEN reduced_cource IS NULL THEN 'null_rate' END AS rate_gap
FROM versions LEFT JOIN {{rate_days}} rates USING (on_date, currency_rk)

WITH chart AS (
    SELECT ledger_account::VARCHAR AS code, first(characteristic ORDER BY start_date DESC) AS side
    FROM md_ledger_account_s
    GROUP BY ledger_account
),
currencies AS (SELECT currency_rk, list(currency_code) AS codes FROM md_currency_d GROUP BY ALL)
SELECT account_rk, data_actual_date, rule
FROM (
    SELECT account_rk, data_actual_date,
        NOT regexp_full_match(account_number, '[0-9]{20}') AS number_format,
        char_type NOT IN ('А', 'П') AS unknown_side,
        data_actual_end_date < data_actual_date AS inverted_dates,
        code IS NULL AS unknown_ledger,
        char_type IN ('А', 'П') AND char_type <> side AS side_mismatch,
        codes IS NULL AS unknown_currency,
        NOT list_contains(codes, currency_code) AS code_mismatch
    FROM md_account_d
    LEFT JOIN chart ON code = left(account_number, 5)
    LEFT JOIN currencies USING (currency_rk)
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (account_rk, data_actual_date))))
WHERE broken

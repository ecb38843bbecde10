WITH cuts AS (
    SELECT account_rk, day, lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS last
    FROM (
        SELECT account_rk, data_actual_date AS day FROM md_account_d
        UNION
        SELECT account_rk, data_actual_end_date + 1 FROM md_account_d
    )
),
pieces AS (
    SELECT account_rk, day, last, account_number, char_type, currency_rk, currency_code
    FROM cuts JOIN md_account_d USING (account_rk)
    WHERE day BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY account_rk, day ORDER BY data_actual_date DESC) = 1
),
runs AS (
    SELECT *, last - sum(last - day + 1) OVER (
        PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code ORDER BY day
    )::INT AS run
    FROM pieces
)
SELECT min(day) AS data_actual_date, max(last) AS data_actual_end_date,
    account_rk, account_number, char_type, currency_rk, currency_code
FROM runs
GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run

-- Form 101 for each of the `run_dates` that the enclosing query names.
WITH periods AS (
    SELECT (run_date - INTERVAL 1 MONTH)::DATE AS from_date, run_date - 1 AS to_date FROM run_dates
),
codes AS (
    SELECT DISTINCT from_date, to_date, left(account_number, 5) AS ledger_account
    FROM periods JOIN md_account_d ON data_actual_date <= from_date AND data_actual_end_date >= to_date
),
chart AS (
    SELECT to_date, ledger_account::VARCHAR AS ledger_account, chapter, characteristic
    FROM periods JOIN md_ledger_account_s ON start_date <= from_date AND end_date >= to_date
    QUALIFY row_number() OVER (PARTITION BY to_date, ledger_account ORDER BY start_date DESC) = 1
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
    coalesce(sum(balance_in) FILTER (is_rouble), 0)::DECIMAL(23, 8) AS balance_in_rub,
    coalesce(sum(balance_in) FILTER (NOT is_rouble), 0)::DECIMAL(23, 8) AS balance_in_val,
    coalesce(sum(balance_in), 0)::DECIMAL(23, 8) AS balance_in_total,
    coalesce(sum(turn_deb) FILTER (is_rouble), 0)::DECIMAL(23, 8) AS turn_deb_rub,
    coalesce(sum(turn_deb) FILTER (NOT is_rouble), 0)::DECIMAL(23, 8) AS turn_deb_val,
    coalesce(sum(turn_deb), 0)::DECIMAL(23, 8) AS turn_deb_total,
    coalesce(sum(turn_cre) FILTER (is_rouble), 0)::DECIMAL(23, 8) AS turn_cre_rub,
    coalesce(sum(turn_cre) FILTER (NOT is_rouble), 0)::DECIMAL(23, 8) AS turn_cre_val,
    coalesce(sum(turn_cre), 0)::DECIMAL(23, 8) AS turn_cre_total,
    coalesce(sum(balance_out) FILTER (is_rouble), 0)::DECIMAL(23, 8) AS balance_out_rub,
    coalesce(sum(balance_out) FILTER (NOT is_rouble), 0)::DECIMAL(23, 8) AS balance_out_val,
    coalesce(sum(balance_out), 0)::DECIMAL(23, 8) AS balance_out_total
FROM codes
LEFT JOIN chart USING (to_date, ledger_account)
LEFT JOIN {{report_accounts}} USING (from_date, to_date, ledger_account)
GROUP BY ALL

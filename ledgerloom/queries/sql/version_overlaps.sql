WITH versions(table_name, entity_id, first, last) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL
    SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL
    SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date
    FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
)
SELECT table_name, entity_id, earlier.first AS earlier_start, later.first AS later_start,
    least(earlier.last, later.last) AS overlap_end,
    (overlap_end - later.first + 1)::INT AS overlap_days
FROM versions earlier JOIN versions later USING (table_name, entity_id)
WHERE earlier.first < later.first AND later.first <= earlier.last AND later.first <= later.last

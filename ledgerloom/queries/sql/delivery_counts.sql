-- Per detail table, what its extract holds and how that relates to the stored keys.
WITH stored AS (
    SELECT 'ft_posting_f' AS table_name, NULL AS row_key FROM ft_posting_f
    UNION ALL SELECT 'ft_balance_f', on_date || ' ' || account_rk FROM ft_balance_f
    UNION ALL SELECT 'md_account_d', data_actual_date || ' ' || account_rk FROM md_account_d
    UNION ALL SELECT 'md_currency_d', data_actual_date || ' ' || currency_rk FROM md_currency_d
    UNION ALL
    SELECT 'md_exchange_rate_d', data_actual_date || ' ' || currency_rk FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s', start_date || ' ' || ledger_account FROM md_ledger_account_s
),
sent AS (
    SELECT table_name, good, list_sort(map_entries(v))::VARCHAR AS content,
        CASE WHEN table_name = 'ft_posting_f' THEN content
        ELSE coalesce(v['on_date'], v['data_actual_date'], v['start_date']) || ' '
            || coalesce(v['account_rk'], v['currency_rk'], v['ledger_account']) END AS row_key
    FROM {{checked_lines}}
    WHERE origin = 'delivery'
),
sent_keys AS (
    SELECT table_name, row_key, count(DISTINCT content) AS variants FROM sent WHERE good GROUP BY ALL
)
SELECT name AS table_name,
    (SELECT count(*) FROM sent WHERE table_name = name) AS rows_read,
    (SELECT count(*) FROM sent WHERE table_name = name AND NOT good) AS rows_bad,
    (SELECT count(*) FROM sent_keys WHERE table_name = name) AS rows_kept,
    (SELECT count(*) FROM sent_keys WHERE table_name = name AND variants > 1) AS conflicting_keys,
    (SELECT count(*) FROM sent_keys JOIN stored USING (table_name, row_key) WHERE table_name = name)
        AS rows_updated,
    (SELECT count(*) FROM stored WHERE table_name = name) AS rows_before,
    CASE WHEN name = 'ft_posting_f' THEN (SELECT count(*) FROM ft_posting_f) ELSE 0 END
        AS rows_deleted
FROM unnest([
    'ft_balance_f', 'ft_posting_f', 'md_account_d',
    'md_currency_d', 'md_exchange_rate_d', 'md_ledger_account_s'
]) AS targets(name)

-- Each warehouse table's size and control sum, with the marts filled for January.
WITH amounts(table_name, amount) AS (
    SELECT 'ds.ft_balance_f', balance_out FROM ft_balance_f
    UNION ALL SELECT 'ds.ft_posting_f', debet_amount FROM ft_posting_f
    UNION ALL SELECT 'ds.md_account_d', NULL FROM md_account_d
    UNION ALL SELECT 'ds.md_currency_d', NULL FROM md_currency_d
    UNION ALL SELECT 'ds.md_exchange_rate_d', reduced_cource FROM md_exchange_rate_d
    UNION ALL SELECT 'ds.md_ledger_account_s', NULL FROM md_ledger_account_s
    UNION ALL SELECT 'dm.dm_account_turnover_f', debet_amount_rub FROM {{turnover_backfill}}
    UNION ALL SELECT 'dm.dm_account_balance_f', balance_out_rub FROM {{balance_backfill}}
    UNION ALL
    SELECT unnest(['dm.dm_f101_round_f', 'dm.dm_f101_round_f_v2']), balance_out_total FROM {{form_101}}
    UNION ALL SELECT 'logs.logs_table', NULL FROM logs_table
),
tables(table_name, column_count, has_amount) AS (
    VALUES ('ds.ft_balance_f', 4, true), ('ds.ft_posting_f', 5, true), ('ds.md_account_d', 7, false),
        ('ds.md_currency_d', 5, false), ('ds.md_exchange_rate_d', 5, true),
        ('ds.md_ledger_account_s', 28, false), ('dm.dm_account_turnover_f', 6, true),
        ('dm.dm_account_balance_f', 4, true), ('dm.dm_f101_round_f', 17, true),
        ('dm.dm_f101_round_f_v2', 17, true), ('logs.logs_table', 6, false)
)
SELECT table_name, column_count, count(amounts.table_name) AS row_count,
    if(has_amount, coalesce(sum(amount), 0), NULL) AS control_sum
FROM tables LEFT JOIN amounts USING (table_name)
GROUP BY table_name, column_count, has_amount

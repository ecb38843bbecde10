WITH snapshots AS {{load_balances}}, postings AS {{load_postings}}, accounts AS {{load_accounts}},
    currencies AS {{load_currencies}}, loaded_rates AS {{load_exchange_rates}},
    loaded_chart AS {{load_ledger_accounts}}
SELECT 1 AS stage, * REPLACE (
    if(ends_with(table_name, '_v2'), 0, row_count) AS row_count,
    if(ends_with(table_name, '_v2'), 0, control_sum) AS control_sum
)
FROM {{table_figures}}
UNION ALL
SELECT 2, * FROM (
    WITH ft_balance_f AS (FROM snapshots), ft_posting_f AS (FROM postings),
        md_account_d AS (FROM accounts), md_currency_d AS (FROM currencies),
        md_exchange_rate_d AS (FROM loaded_rates), md_ledger_account_s AS (FROM loaded_chart)
    SELECT * FROM {{table_figures}}
)

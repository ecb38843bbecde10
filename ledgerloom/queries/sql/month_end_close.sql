WITH snapshots AS {{load_balances}}, postings AS {{load_postings}}, accounts AS {{load_accounts}},
    loaded_rates AS {{load_exchange_rates}}, loaded_chart AS {{load_ledger_accounts}}
SELECT * FROM (
    WITH ft_balance_f AS (FROM snapshots), ft_posting_f AS (FROM postings),
        md_account_d AS (FROM accounts), md_exchange_rate_d AS (FROM loaded_rates),
        md_ledger_account_s AS (FROM loaded_chart)
    SELECT * FROM {{form_101}}
)

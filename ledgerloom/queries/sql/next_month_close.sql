WITH first_snapshots AS {{load_balances}}, first_postings AS {{load_postings}},
    first_accounts AS {{load_accounts}}, first_rates AS {{load_exchange_rates}},
    first_chart AS {{load_ledger_accounts}}
SELECT * FROM (
    WITH ft_balance_f AS (FROM first_snapshots), ft_posting_f AS (FROM first_postings),
        md_account_d AS (FROM first_accounts), md_exchange_rate_d AS (FROM first_rates),
        md_ledger_account_s AS (FROM first_chart),
        raw_balance AS (FROM next_balance), raw_posting AS (FROM next_posting),
        raw_account AS (FROM next_account), extract_files AS (FROM next_files),
        second_postings AS {{load_postings}}, second_accounts AS {{load_accounts}},
        second_rates AS {{load_exchange_rates}}, second_chart AS {{load_ledger_accounts}},
        brought_forward AS (FROM {{daily_balances}} WHERE on_date = DATE '2018-01-31')
    SELECT * FROM {{form_101}}
    UNION ALL
    SELECT * FROM (
        WITH ft_posting_f AS (FROM second_postings), md_account_d AS (FROM second_accounts),
            md_exchange_rate_d AS (FROM second_rates), md_ledger_account_s AS (FROM second_chart),
            seed AS (FROM brought_forward), first_day AS (SELECT DATE '2018-02-01'),
            run_dates AS (SELECT DATE '2018-03-01' AS run_date)
        SELECT * FROM {{trial_balances daily_balances=carried_balances}}
    )
)

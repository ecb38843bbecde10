-- The columns that files and extracts carry, with their kinds and limits.
SELECT table_name, unnest(names) AS column_name, type, required, max_length
FROM (VALUES
    ('ft_posting_f', ['oper_date'], 'date', true, NULL),
    ('ft_posting_f', ['credit_account_rk', 'debet_account_rk'], 'bigint', true, NULL),
    ('ft_posting_f', ['credit_amount', 'debet_amount'], 'money', false, NULL),
    ('ft_balance_f', ['on_date'], 'date', true, NULL),
    ('ft_balance_f', ['account_rk'], 'bigint', true, NULL),
    ('ft_balance_f', ['currency_rk'], 'bigint', false, NULL),
    ('ft_balance_f', ['balance_out'], 'money', false, NULL),
    ('md_account_d', ['data_actual_date', 'data_actual_end_date'], 'date', true, NULL),
    ('md_account_d', ['account_rk', 'currency_rk'], 'bigint', true, NULL),
    ('md_account_d', ['account_number'], 'text', true, 20),
    ('md_account_d', ['char_type'], 'text', true, 1),
    ('md_account_d', ['currency_code'], 'text', true, 3),
    ('md_currency_d', ['currency_rk'], 'bigint', true, NULL),
    ('md_currency_d', ['data_actual_date'], 'date', true, NULL),
    ('md_currency_d', ['data_actual_end_date'], 'date', false, NULL),
    ('md_currency_d', ['currency_code'], 'padded', false, 3),
    ('md_currency_d', ['code_iso_char'], 'text', false, 3),
    ('md_exchange_rate_d', ['data_actual_date'], 'date', true, NULL),
    ('md_exchange_rate_d', ['data_actual_end_date'], 'date', false, NULL),
    ('md_exchange_rate_d', ['currency_rk'], 'bigint', true, NULL),
    ('md_exchange_rate_d', ['reduced_cource'], 'rate', false, NULL),
    ('md_exchange_rate_d', ['code_iso_num'], 'text', false, 3),
    ('md_ledger_account_s', ['chapter', 'characteristic'], 'text', false, 1),
    ('md_ledger_account_s', ['chapter_name'], 'text', false, 16),
    ('md_ledger_account_s', ['section_number', 'ledger1_account'], 'int', false, NULL),
    ('md_ledger_account_s', ['section_name'], 'text', false, 22),
    ('md_ledger_account_s', ['subsection_name'], 'text', false, 21),
    ('md_ledger_account_s', ['ledger1_account_name'], 'text', false, 47),
    ('md_ledger_account_s', ['ledger_account'], 'bigint', true, NULL),
    ('md_ledger_account_s', ['ledger_account_name'], 'text', false, 153),
    ('md_ledger_account_s', ['start_date'], 'date', true, NULL),
    ('md_ledger_account_s', ['end_date'], 'date', false, NULL),
    ('report', ['from_date', 'to_date'], 'date', false, NULL),
    ('report', ['chapter', 'characteristic'], 'text', false, 1),
    ('report', ['ledger_account'], 'text', false, 5),
    ('report', ['balance_in_rub', 'balance_in_val', 'balance_in_total'], 'money', false, NULL),
    ('report', ['turn_deb_rub', 'turn_deb_val', 'turn_deb_total'], 'money', false, NULL),
    ('report', ['turn_cre_rub', 'turn_cre_val', 'turn_cre_total'], 'money', false, NULL),
    ('report', ['balance_out_rub', 'balance_out_val', 'balance_out_total'], 'money', false, NULL)
) AS rules(table_name, names, type, required, max_length)

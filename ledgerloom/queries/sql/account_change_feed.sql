SELECT data_actual_date, account_rk, line_no,
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END
        AS change_type,
    CASE WHEN NOT is_new THEN nullif(differing, '') END AS changed_columns
FROM (
    SELECT data_actual_date, account_rk, line_no, stored.char_type IS NULL AS is_new, concat_ws(',',
        if(sent.data_actual_end_date <> stored.data_actual_end_date, 'data_actual_end_date', NULL),
        if(sent.account_number <> stored.account_number, 'account_number', NULL),
        if(sent.char_type <> stored.char_type, 'char_type', NULL),
        if(sent.currency_rk <> stored.currency_rk, 'currency_rk', NULL),
        if(sent.currency_code <> stored.currency_code, 'currency_code', NULL)) AS differing
    FROM {{delivered_accounts}} sent
    LEFT JOIN md_account_d stored USING (data_actual_date, account_rk)
)

WITH sent AS {{delivered_accounts}}
SELECT * EXCLUDE line_no FROM sent
UNION ALL BY NAME
SELECT * FROM md_account_d ANTI JOIN sent USING (data_actual_date, account_rk)

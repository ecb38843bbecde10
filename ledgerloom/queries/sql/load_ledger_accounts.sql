WITH sent AS (
    SELECT v['chapter'] AS chapter, v['chapter_name'] AS chapter_name,
        v['section_number']::INT AS section_number, v['section_name'] AS section_name,
        v['subsection_name'] AS subsection_name, v['ledger1_account']::INT AS ledger1_account,
        v['ledger1_account_name'] AS ledger1_account_name,
        v['ledger_account']::BIGINT AS ledger_account,
        v['ledger_account_name'] AS ledger_account_name, v['characteristic'] AS characteristic,
        v['start_date']::DATE AS start_date, v['end_date']::DATE AS end_date
    FROM {{checked_lines}}
    WHERE good AND table_name = 'md_ledger_account_s'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY v['ledger_account'], v['start_date'])
)
SELECT * FROM md_ledger_account_s ANTI JOIN sent USING (ledger_account, start_date)
UNION ALL BY NAME
SELECT * FROM sent LEFT JOIN (
    SELECT ledger_account, start_date, COLUMNS('^(is_|pair_|min_|max_|ledger_acc_)')
    FROM md_ledger_account_s
) USING (ledger_account, start_date)

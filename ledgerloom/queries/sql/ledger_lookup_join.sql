SELECT from_date, to_date, report.ledger_account, report.characteristic, report.chapter,
    section_number, ledger1_account
FROM {{form_101_periods}} report
LEFT JOIN md_ledger_account_s chart ON chart.ledger_account::VARCHAR = report.ledger_account
    AND start_date <= from_date AND end_date >= to_date
QUALIFY row_number() OVER (PARTITION BY to_date, report.ledger_account ORDER BY start_date DESC) = 1

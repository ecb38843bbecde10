-- The good lines of the report files.
SELECT file_path, line_no, v['from_date']::DATE AS from_date, v['to_date']::DATE AS to_date,
    v['chapter'] AS chapter, v['ledger_account'] AS ledger_account,
    v['characteristic'] AS characteristic,
    v['balance_in_rub']::DECIMAL(23, 8) AS balance_in_rub,
    v['balance_in_val']::DECIMAL(23, 8) AS balance_in_val,
    v['balance_in_total']::DECIMAL(23, 8) AS balance_in_total,
    v['turn_deb_rub']::DECIMAL(23, 8) AS turn_deb_rub,
    v['turn_deb_val']::DECIMAL(23, 8) AS turn_deb_val,
    v['turn_deb_total']::DECIMAL(23, 8) AS turn_deb_total,
    v['turn_cre_rub']::DECIMAL(23, 8) AS turn_cre_rub,
    v['turn_cre_val']::DECIMAL(23, 8) AS turn_cre_val,
    v['turn_cre_total']::DECIMAL(23, 8) AS turn_cre_total,
    v['balance_out_rub']::DECIMAL(23, 8) AS balance_out_rub,
    v['balance_out_val']::DECIMAL(23, 8) AS balance_out_val,
    v['balance_out_total']::DECIMAL(23, 8) AS balance_out_total
FROM {{checked_lines}}
WHERE good AND origin = 'report'

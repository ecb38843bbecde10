SELECT file_path, line_no, rule, ledger_account, difference::DECIMAL(23, 8) AS difference
FROM (
    SELECT file_path, line_no, ledger_account,
        balance_in_total - balance_in_rub - balance_in_val AS balance_in,
        turn_deb_total - turn_deb_rub - turn_deb_val AS turn_deb,
        turn_cre_total - turn_cre_rub - turn_cre_val AS turn_cre,
        balance_out_total - balance_out_rub - balance_out_val AS balance_out,
        balance_out_total - balance_in_total - CASE characteristic
            WHEN 'А' THEN turn_deb_total - turn_cre_total
            WHEN 'П' THEN turn_cre_total - turn_deb_total END AS movement
    FROM {{report_lines}}
) UNPIVOT (difference FOR rule IN (balance_in, turn_deb, turn_cre, balance_out, movement))
WHERE abs(difference) >= 0.01

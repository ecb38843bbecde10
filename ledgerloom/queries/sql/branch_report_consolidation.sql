WITH kept AS (
    SELECT * FROM {{report_lines}}
    WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND ledger_account IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY split_part(file_path, '/', 1), from_date, to_date, ledger_account
        ORDER BY file_path DESC, line_no DESC
    ) = 1
),
sums AS (
    SELECT from_date, to_date, ledger_account, count(*) AS branches,
        coalesce(sum(COLUMNS('^.*_(?:rub|val)$')), 0) AS '\0'
    FROM kept
    GROUP BY from_date, to_date, ledger_account
)
SELECT from_date, to_date, chapter, sums.ledger_account, characteristic, branches,
    balance_in_rub, balance_in_val, balance_in_rub + balance_in_val AS balance_in_total,
    turn_deb_rub, turn_deb_val, turn_deb_rub + turn_deb_val AS turn_deb_total,
    turn_cre_rub, turn_cre_val, turn_cre_rub + turn_cre_val AS turn_cre_total,
    balance_out_rub, balance_out_val, balance_out_rub + balance_out_val AS balance_out_total
FROM sums LEFT JOIN md_ledger_account_s chart
    ON chart.ledger_account::VARCHAR = sums.ledger_account
        AND start_date <= from_date AND end_date >= to_date
QUALIFY row_number() OVER (
    PARTITION BY from_date, to_date, sums.ledger_account ORDER BY start_date DESC
) = 1

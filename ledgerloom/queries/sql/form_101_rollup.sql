WITH chart AS (
    SELECT ledger_account::VARCHAR AS ledger_account, section_number, ledger1_account
    FROM md_ledger_account_s
    WHERE start_date <= DATE '2018-01-01' AND end_date >= DATE '2018-01-31'
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
)
SELECT CASE grouping(chapter, section_number, ledger1_account)
        WHEN 0 THEN 'group' WHEN 1 THEN 'section' WHEN 3 THEN 'chapter' ELSE 'bank' END AS level,
    characteristic, chapter, section_number, ledger1_account, count(*) AS codes,
    sum(balance_in_total) AS balance_in_total, sum(turn_deb_total) AS turn_deb_total,
    sum(turn_cre_total) AS turn_cre_total, sum(balance_out_total) AS balance_out_total
FROM {{form_101}} LEFT JOIN chart USING (ledger_account)
GROUP BY characteristic, ROLLUP (chapter, section_number, ledger1_account)

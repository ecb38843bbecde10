WITH report AS {{form_101_periods}},
checked AS (
    SELECT this.from_date, this.ledger_account, this.characteristic,
        (this.balance_in_total + (this.turn_deb_total - this.turn_cre_total)
            * CASE this.characteristic WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
        )::DECIMAL(23, 8) AS expected_closing,
        (this.balance_out_total - expected_closing)::DECIMAL(23, 8) AS movement_difference,
        (this.balance_in_total - previous.balance_out_total)::DECIMAL(23, 8) AS carry_difference
    FROM report this LEFT JOIN report previous
        ON previous.ledger_account = this.ledger_account AND previous.to_date = this.from_date - 1
)
SELECT *, CASE WHEN movement_difference <> 0 OR carry_difference <> 0 THEN 'failed'
    WHEN expected_closing IS NULL THEN 'unchecked' ELSE 'ok' END AS status
FROM checked

WITH corrected AS {{load_exchange_rates}},
new AS (WITH md_exchange_rate_d AS (FROM corrected) SELECT * FROM {{form_101_periods}})
SELECT from_date, to_date, ledger_account,
    (new.balance_in_total - old.balance_in_total)::DECIMAL(23, 8) AS balance_in_change,
    (new.turn_deb_total - old.turn_deb_total)::DECIMAL(23, 8) AS turn_deb_change,
    (new.turn_cre_total - old.turn_cre_total)::DECIMAL(23, 8) AS turn_cre_change,
    (new.balance_out_total - old.balance_out_total)::DECIMAL(23, 8) AS balance_out_change
FROM {{form_101_periods}} old JOIN new USING (from_date, to_date, ledger_account)
WHERE balance_in_change <> 0 OR turn_deb_change <> 0 OR turn_cre_change <> 0
    OR balance_out_change <> 0

-- The turnover mart for every day with postings.
SELECT on_date, account_rk,
    credit_amount, (credit_amount * rate)::DECIMAL(23, 8) AS credit_amount_rub,
    debet_amount, (debet_amount * rate)::DECIMAL(23, 8) AS debet_amount_rub
FROM {{sum_posting_legs}} JOIN {{account_days}} USING (on_date, account_rk)
WHERE credit_amount <> 0 OR debet_amount <> 0

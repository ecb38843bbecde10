SELECT on_date, account_rk, balance_out,
    (coalesce(balance_out, 0) * coalesce(reduced_cource, 1)::DECIMAL(14, 8))::DECIMAL(23, 8)
        AS balance_out_rub
FROM ft_balance_f LEFT JOIN {{rate_days}} USING (on_date, currency_rk)
WHERE on_date = DATE '2017-12-31' AND account_rk IN (SELECT account_rk FROM md_account_d)

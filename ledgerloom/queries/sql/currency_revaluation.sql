SELECT on_date, account_rk, currency_rk, rate, rate_gap IS NOT NULL AS rate_defaulted,
    balance_out, balance_out_rub, (balance_out * rate)::DECIMAL(23, 8) AS revalued_rub,
    (revalued_rub - balance_out_rub)::DECIMAL(23, 8) AS difference_rub
FROM {{quarter_balances}}
WHERE NOT is_rouble AND on_date = last_day(on_date)

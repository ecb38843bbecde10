SELECT on_date, currency_rk,
    coalesce(sum(balance_out) FILTER (debit_sign = 1), 0)::DECIMAL(23, 8) AS assets,
    coalesce(sum(balance_out) FILTER (debit_sign = -1), 0)::DECIMAL(23, 8) AS liabilities,
    coalesce(sum(balance_out) FILTER (debit_sign = 0), 0)::DECIMAL(23, 8) AS unclassified,
    (assets - liabilities)::DECIMAL(23, 8) AS net_position,
    (net_position * rate)::DECIMAL(23, 8) AS net_position_rub
FROM {{quarter_balances}}
GROUP BY on_date, currency_rk, rate

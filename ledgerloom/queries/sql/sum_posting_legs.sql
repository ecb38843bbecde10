SELECT on_date, account_rk,
    coalesce(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
    coalesce(sum(amount) FILTER (side = 'debet'), 0)::DECIMAL(23, 8) AS debet_amount
FROM {{posting_legs}}
GROUP BY on_date, account_rk

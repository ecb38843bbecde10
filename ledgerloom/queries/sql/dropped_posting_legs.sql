SELECT on_date AS oper_date, account_rk, side,
    CASE WHEN account_rk IN (SELECT account_rk FROM md_account_d) THEN 'not_valid'
         ELSE 'unknown_account' END AS reason,
    count(*) AS legs, coalesce(sum(amount), 0)::DECIMAL(23, 8) AS amount
FROM {{posting_legs}} ANTI JOIN {{account_days}} USING (on_date, account_rk)
GROUP BY on_date, account_rk, side

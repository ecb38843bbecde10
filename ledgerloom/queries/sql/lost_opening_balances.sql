SELECT *, CASE WHEN account_rk IN (SELECT account_rk FROM md_account_d) THEN 'not_valid'
    ELSE 'unknown_account' END AS reason
FROM ft_balance_f
WHERE on_date = DATE '2017-12-31' AND account_rk NOT IN (SELECT account_rk FROM {{account_balance}})

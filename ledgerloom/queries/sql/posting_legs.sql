SELECT oper_date AS on_date, 'debet' AS side, debet_account_rk AS account_rk,
    credit_account_rk AS counter_account_rk, debet_amount AS amount
FROM ft_posting_f
UNION ALL
SELECT oper_date, 'credit', credit_account_rk, debet_account_rk, credit_amount FROM ft_posting_f

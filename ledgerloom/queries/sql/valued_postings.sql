-- Each posting with the ledger code and rouble value of both legs.
WITH days AS {{account_days}}
SELECT posting.*,
    debit.ledger_account AS debet_ledger, (debet_amount * debit.rate)::DECIMAL(23, 8) AS debet_rub,
    credit.ledger_account AS credit_ledger, (credit_amount * credit.rate)::DECIMAL(23, 8) AS credit_rub
FROM ft_posting_f posting
LEFT JOIN days debit ON debit.account_rk = debet_account_rk AND debit.on_date = oper_date
LEFT JOIN days credit ON credit.account_rk = credit_account_rk AND credit.on_date = oper_date

SELECT date_trunc('month', oper_date)::DATE AS month_start, debet_ledger, credit_ledger,
    count(*) AS postings, coalesce(sum(debet_rub), 0) AS debet_rub,
    coalesce(sum(credit_rub), 0) AS credit_rub
FROM {{valued_postings}}
GROUP BY ALL

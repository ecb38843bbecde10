SELECT oper_date, count(*) AS postings, count(*) FILTER (NOT checkable) AS unchecked,
    count(*) FILTER (abs(debet_rub - credit_rub) > 1) AS unbalanced,
    coalesce(sum(debet_rub) FILTER (checkable), 0) AS debet_rub,
    coalesce(sum(credit_rub) FILTER (checkable), 0) AS credit_rub,
    max(abs(debet_rub - credit_rub))::DECIMAL(23, 8) AS largest_difference_rub
FROM (SELECT *, debet_rub IS NOT NULL AND credit_rub IS NOT NULL AS checkable FROM {{valued_postings}})
GROUP BY oper_date

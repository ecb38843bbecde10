WITH new AS {{load_postings}},
fates AS (
    SELECT *, 0 AS change FROM (FROM ft_posting_f INTERSECT ALL FROM new)
    UNION ALL SELECT *, -1 FROM (FROM ft_posting_f EXCEPT ALL FROM new)
    UNION ALL SELECT *, 1 FROM (FROM new EXCEPT ALL FROM ft_posting_f)
)
SELECT oper_date, count(*) FILTER (change = 0) AS kept_rows,
    count(*) FILTER (change = -1) AS removed_rows, count(*) FILTER (change = 1) AS added_rows,
    coalesce(sum(debet_amount * change), 0) AS debet_change,
    coalesce(sum(credit_amount * change), 0) AS credit_change
FROM fates
GROUP BY oper_date

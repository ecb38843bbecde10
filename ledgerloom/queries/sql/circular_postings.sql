WITH RECURSIVE steps AS MATERIALIZED (
    SELECT DISTINCT oper_date, debet_amount, debet_account_rk AS src, credit_account_rk AS dst
    FROM ft_posting_f
    WHERE debet_amount > 0 AND debet_account_rk <> credit_account_rk
),
reaches AS (
    SELECT * FROM steps
    UNION
    SELECT oper_date, debet_amount, reaches.src, steps.dst
    FROM reaches JOIN steps USING (oper_date, debet_amount)
    WHERE steps.src = reaches.dst
)
SELECT oper_date, debet_amount, there.src AS account_rk, min(there.dst) AS ring_id,
    count(*) AS ring_size
FROM reaches there JOIN reaches back USING (oper_date, debet_amount)
WHERE back.src = there.dst AND back.dst = there.src
GROUP BY ALL

WITH RECURSIVE transfers AS MATERIALIZED (FROM ft_posting_f WHERE debet_amount > 0),
reached(account_rk, first_date, min_hops, hops) USING KEY (account_rk) AS (
    SELECT DISTINCT debet_account_rk, DATE '0001-01-01', 0, 0
    FROM transfers
    WHERE debet_account_rk NOT IN (SELECT account_rk FROM md_account_d)
    UNION ALL
    SELECT credit_account_rk, min(oper_date), min(coalesce(known.min_hops, reached.hops + 1)),
        min(reached.hops + 1)
    FROM reached
    JOIN transfers ON debet_account_rk = reached.account_rk AND oper_date >= reached.first_date
    LEFT JOIN recurring.reached known ON known.account_rk = credit_account_rk
    WHERE known.first_date IS NULL OR oper_date < known.first_date
    GROUP BY credit_account_rk
)
SELECT account_rk, first_date, min_hops
FROM reached
WHERE account_rk IN (SELECT account_rk FROM md_account_d)

SELECT *, (floor(cumulative_rub)::HUGEINT // 5000000
    - floor(cumulative_rub - size_rub)::HUGEINT // 5000000)::BIGINT AS hits
FROM (
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
        abs(debet_rub) AS size_rub,
        sum(abs(debet_rub)) OVER (
            ORDER BY oper_date, debet_account_rk, credit_account_rk, debet_amount,
                credit_amount NULLS FIRST
            ROWS UNBOUNDED PRECEDING
        ) AS cumulative_rub
    FROM {{valued_postings}}
    WHERE debet_rub IS NOT NULL
)
WHERE hits > 0

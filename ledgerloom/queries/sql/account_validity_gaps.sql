WITH versions AS (
    SELECT account_rk, data_actual_date AS first, data_actual_end_date AS last
    FROM md_account_d
    WHERE first <= last
),
gaps AS (
    SELECT account_rk, ended.last + 1 AS gap_start, min(other.first) - 1 AS gap_end
    FROM versions ended JOIN versions other USING (account_rk)
    WHERE other.last > ended.last
    GROUP BY account_rk, ended.last
    HAVING gap_start <= gap_end
)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS gap_days, balance_out_rub AS lost_balance_rub
FROM gaps LEFT JOIN {{daily_balances}} mart
    ON mart.account_rk = gaps.account_rk AND on_date = gap_start - 1

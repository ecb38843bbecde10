SELECT *, (sum(estimated_legs) OVER (PARTITION BY month_start))::BIGINT AS month_legs
FROM (
    SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk, count(*) AS estimated_legs
    FROM {{posting_legs}}
    GROUP BY ALL
)
QUALIFY estimated_legs * 200 >= month_legs

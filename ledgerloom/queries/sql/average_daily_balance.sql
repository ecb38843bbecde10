-- Averages are rounded in whole units of the eighth place, since decimal division isn't exact here.
WITH months AS (
    SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk, count(*)::INT AS days,
        sum((balance_out * 100000000)::HUGEINT) AS units,
        sum((balance_out_rub * 100000000)::HUGEINT) AS units_rub,
        min(balance_out) AS min_balance, max(balance_out) AS max_balance
    FROM {{quarter_balances}}
    GROUP BY ALL
)
SELECT month_start, account_rk, days,
    (((2 * units + sign(units) * days) // (2 * days))::DECIMAL(23, 0) * 0.00000001)
        ::DECIMAL(23, 8) AS average_balance,
    (((2 * units_rub + sign(units_rub) * days) // (2 * days))::DECIMAL(23, 0) * 0.00000001)
        ::DECIMAL(23, 8) AS average_balance_rub,
    min_balance, max_balance
FROM months

WITH marts(table_name, day, amount) AS (
    SELECT 'dm_account_turnover_f', on_date, debet_amount_rub FROM {{daily_turnover}}
    WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
    UNION ALL
    SELECT 'dm_account_balance_f', on_date, balance_out_rub FROM {{daily_balances}}
    UNION ALL
    SELECT 'dm_f101_round_f', to_date, balance_out_total FROM {{form_101_periods}}
)
SELECT table_name, count(day) FILTER (day <= DATE '2018-01-31') AS rows_before,
    0::BIGINT AS rows_emptied, count(day) AS rows_after, coalesce(sum(amount), 0) AS control_sum
FROM unnest(['dm_account_turnover_f', 'dm_account_balance_f', 'dm_f101_round_f']) AS names(table_name)
LEFT JOIN marts USING (table_name)
GROUP BY table_name

SELECT *, (
    SELECT arg_max(reduced_cource, data_actual_date)
    FROM md_exchange_rate_d rates
    WHERE rates.currency_rk = exposed.currency_rk AND data_actual_date <= on_date
        AND reduced_cource IS NOT NULL
) AS last_known_rate
FROM (
    SELECT on_date, currency_rk, rate_gap AS reason, count(*) AS accounts,
        sum(debet_amount) AS debet_amount, sum(credit_amount) AS credit_amount
    FROM {{daily_turnover}} JOIN {{account_days}} USING (on_date, account_rk)
    WHERE NOT is_rouble AND rate_gap IS NOT NULL
    GROUP BY ALL
) exposed

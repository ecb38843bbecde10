-- Each currency's rate version on each day that has one.
SELECT on_date, currency_rk, reduced_cource
FROM {{calendar}} JOIN md_exchange_rate_d ON on_date BETWEEN data_actual_date AND data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY on_date, currency_rk ORDER BY data_actual_date DESC) = 1

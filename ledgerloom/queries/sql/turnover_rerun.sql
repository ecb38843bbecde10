SELECT * FROM {{daily_turnover}} WHERE on_date NOT BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
UNION ALL
SELECT * FROM (WITH ft_posting_f AS {{load_postings}} SELECT * FROM {{turnover_backfill}})

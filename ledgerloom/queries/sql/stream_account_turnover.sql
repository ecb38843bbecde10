SELECT * FROM {{daily_turnover}}

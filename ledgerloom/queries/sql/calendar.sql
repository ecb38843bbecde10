-- The opening day, the quarter, and any other day with postings.
SELECT unnest(generate_series(DATE '2017-12-31', DATE '2018-03-31', INTERVAL 1 DAY))::DATE AS on_date
UNION
SELECT oper_date FROM ft_posting_f

SELECT *, (credit_amount * (copies - 1)::INT)::DECIMAL(23, 8) AS excess_credit,
    (debet_amount * (copies - 1)::INT)::DECIMAL(23, 8) AS excess_debet
FROM (SELECT *, count(*) AS copies FROM ft_posting_f GROUP BY ALL)
WHERE copies > 1

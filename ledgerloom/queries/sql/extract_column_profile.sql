WITH cells AS (
    SELECT *, coalesce(trim(text, ' ') IN ('', 'NaN', 'NULL', 'N/A'), true) AS missing
    FROM {{checked_cells}}
    WHERE origin = 'delivery'
)
SELECT raw_name AS table_name, column_name,
    count(*) FILTER (missing) AS null_values,
    count(*) FILTER (NOT missing AND value IS NULL) AS unreadable_values,
    count(value) AS readable_values, count(DISTINCT value) AS distinct_values,
    max(length(text))::INT AS max_length
FROM (VALUES
    ('raw_posting', 'ft_posting_f'), ('raw_balance', 'ft_balance_f'), ('raw_account', 'md_account_d')
) AS raw_tables(raw_name, table_name)
JOIN {{column_rules}} USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY raw_name, column_name

SELECT table_name, line_no, column_name, rule, text AS raw_value
FROM {{checked_cells}}
WHERE origin = 'delivery' AND rule IS NOT NULL

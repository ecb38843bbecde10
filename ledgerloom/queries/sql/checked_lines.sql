-- One row per data line: whether it is good, and its values by column name.
SELECT origin, table_name, file_path, line_no, count(rule) = 0 AS good,
    map_from_entries(list((column_name, value))) AS v
FROM {{checked_cells}}
GROUP BY origin, table_name, file_path, line_no

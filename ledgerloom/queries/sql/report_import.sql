SELECT * EXCLUDE (file_path, line_no) FROM {{report_lines}}

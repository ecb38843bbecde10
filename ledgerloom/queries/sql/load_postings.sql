SELECT DISTINCT * EXCLUDE (origin, file_path, line_no)
FROM {{good_postings}}
WHERE origin = 'delivery'

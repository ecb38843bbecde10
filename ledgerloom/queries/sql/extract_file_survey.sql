WITH lines AS (
    SELECT file_path, max(line) FILTER (is_header) AS header, count(*) - 1 AS data_rows
    FROM {{file_lines}}
    WHERE kind = 'extract'
    GROUP BY file_path
)
SELECT file_path, regexp_extract(file_path, '([^/]*)\.csv$', 1) AS table_name,
    NOT contains(file_path, '/') AS in_delivery,
    CASE WHEN is_utf8 THEN 'utf-8' ELSE 'windows-1251' END AS encoding,
    size_bytes, header, coalesce(data_rows, 0) AS data_rows,
    len(regexp_extract_all(text, '[\x{400}-\x{4FF}]')) AS cyrillic_chars
FROM {{decoded_files}} LEFT JOIN lines USING (file_path)
WHERE kind = 'extract' AND ends_with(file_path, '.csv')

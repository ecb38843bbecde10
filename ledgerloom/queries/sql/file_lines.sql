-- The non-empty lines of every file, split into unquoted fields.
WITH numbered AS (
    SELECT kind, file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT kind, file_path, string_split_regex(text, '\r?\n') AS lines FROM {{decoded_files}})
)
SELECT kind, file_path, line_no, line,
    line_no = min(line_no) OVER (PARTITION BY kind, file_path) AS is_header,
    [CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"')
          ELSE cell END
     FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS cells
FROM numbered
WHERE line <> ''

-- One row per field of every extract, archive and report line: its value and the rule it breaks.
WITH rules AS {{column_rules}},
lines AS (
    SELECT *,
        CASE WHEN kind = 'report' THEN 'report' WHEN contains(file_path, '/') THEN 'archive'
             ELSE 'delivery' END AS origin,
        CASE WHEN kind = 'report' THEN 'report'
             ELSE regexp_extract(file_path, '(\w+)\.csv$', 1) END AS table_name
    FROM {{file_lines}}
    WHERE kind = 'report'
        OR file_path IN ('md_currency_d.csv', 'md_exchange_rate_d.csv', 'md_ledger_account_s.csv')
        OR starts_with(file_path, 'archive/') AND ends_with(file_path, '/ft_posting_f.csv')
),
data_lines AS (
    SELECT body.*, [lower(name) FOR name IN head.cells] AS names
    FROM lines body JOIN lines head USING (kind, file_path)
    WHERE head.is_header AND NOT body.is_header
),
raw_cells AS (
    SELECT 'ft_posting_f' AS table_name, * FROM raw_posting
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL BY NAME
    SELECT 'ft_balance_f' AS table_name, * FROM raw_balance
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL BY NAME
    SELECT 'md_account_d' AS table_name, * FROM raw_account
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
),
cells AS (
    SELECT 'delivery' AS origin, table_name, '' AS file_path, line_no, column_name, text
    FROM raw_cells
    UNION ALL
    SELECT origin, table_name, file_path, line_no, column_name,
        cells[list_position(names, column_name)]
    FROM data_lines JOIN rules USING (table_name)
    WHERE len(cells) = len(names)
),
trimmed AS (
    SELECT *, CASE WHEN trim(text, ' ') NOT IN ('', 'NaN', 'NULL', 'N/A') THEN trim(text, ' ') END AS word
    FROM cells JOIN rules USING (table_name, column_name)
),
spelled AS (
    SELECT *,
        CASE WHEN regexp_full_match(word, '[+-]?\d+(\.0)?') THEN word END AS whole,
        CASE WHEN regexp_full_match(word, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN word END AS number
    FROM trimmed
),
typed AS (
    SELECT *, CASE type
        WHEN 'text' THEN CASE WHEN word IS NOT NULL THEN text END
        WHEN 'int' THEN try_cast(whole AS INT)::VARCHAR
        WHEN 'bigint' THEN try_cast(whole AS BIGINT)::VARCHAR
        WHEN 'money' THEN try_cast(number AS DECIMAL(23, 8))::VARCHAR
        WHEN 'rate' THEN try_cast(number AS DECIMAL(14, 8))::VARCHAR
        WHEN 'padded' THEN CASE WHEN word IS NULL THEN '000'
            ELSE printf('%03d', trunc(try_cast(number AS DECIMAL(23, 8)))::BIGINT) END
        WHEN 'date' THEN CASE
            WHEN regexp_full_match(word, '\d{4}-\d\d-\d\d') THEN try_cast(word AS DATE)
            WHEN regexp_full_match(word, '\d\d(\.\d\d\.|-\d\d-|/\d\d/)\d{4}')
            THEN try_strptime(translate(word, './', '--'), ['%d-%m-%Y', '%m-%d-%Y'])::DATE
        END::VARCHAR
    END AS value
    FROM spelled
)
SELECT origin, table_name, file_path, line_no, column_name, text, value,
    CASE WHEN word IS NULL AND required THEN 'missing'
         WHEN word IS NOT NULL AND value IS NULL THEN 'unreadable'
         WHEN length(value) > max_length THEN 'too_long' END AS rule
FROM typed
UNION ALL
SELECT origin, table_name, file_path, line_no, '*', line, NULL, 'field_count'
FROM data_lines
WHERE len(cells) <> len(names)

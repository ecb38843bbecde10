WITH counts AS (
    SELECT *, sum(rows_bad + conflicting_keys) OVER () = 0 AS clean,
        rows_before - rows_deleted + rows_kept - rows_updated AS rows_loaded
    FROM {{delivery_counts}}
)
SELECT 1 AS attempt, table_name, rows_bad, conflicting_keys, clean AS committed,
    CASE WHEN clean THEN rows_loaded ELSE rows_before END AS rows_after
FROM counts
UNION ALL
SELECT 2, table_name, 0, 0, true, rows_loaded FROM counts

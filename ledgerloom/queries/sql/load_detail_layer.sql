SELECT table_name, rows_read, rows_bad, rows_read - rows_bad - rows_kept AS rows_repeated,
    rows_kept - rows_updated AS rows_inserted, rows_updated, rows_deleted,
    rows_before - rows_deleted + rows_kept - rows_updated AS rows_after
FROM {{delivery_counts}}

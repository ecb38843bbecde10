WITH counts AS (
    SELECT *, table_name IN ('ft_balance_f', 'ft_posting_f') AS early,
        rows_before - rows_deleted + rows_kept - rows_updated AS rows_after
    FROM {{delivery_counts}}
)
SELECT table_name, CASE WHEN early THEN rows_after ELSE rows_before END AS rows_at_stop, rows_after,
    CASE WHEN early THEN 1 ELSE 2 END AS finished_in_run,
    1::BIGINT AS success_audits, (table_name = 'md_account_d')::BIGINT AS failure_audits
FROM counts

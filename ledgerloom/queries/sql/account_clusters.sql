WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT account_rk, counter_account_rk FROM {{posting_legs}}
),
labels(account_rk, cluster_id) USING KEY (account_rk) AS (
    SELECT DISTINCT account_rk, account_rk FROM links
    UNION ALL
    SELECT counter_account_rk, min(labels.cluster_id)
    FROM labels
    JOIN links USING (account_rk)
    JOIN recurring.labels known ON known.account_rk = counter_account_rk
    WHERE labels.cluster_id < known.cluster_id
    GROUP BY counter_account_rk
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels

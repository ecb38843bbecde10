-- Serves each deal's reversals one at a time, counting the originals taken so far.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *, debet_amount > 0 AS is_original,
        concat_ws(' ', credit_account_rk, debet_account_rk, abs(credit_amount), abs(debet_amount))
            AS deal,
        row_number() OVER (PARTITION BY deal, is_original ORDER BY oper_date) AS turn
    FROM ft_posting_f
    WHERE credit_amount > 0 AND debet_amount > 0 OR credit_amount < 0 AND debet_amount < 0
),
served(deal, turn, taken, original_date) AS (
    SELECT DISTINCT deal, 0::BIGINT, 0::BIGINT, NULL::DATE FROM turns WHERE NOT is_original
    UNION ALL
    SELECT served.deal, reversal.turn, coalesce(original.turn, taken), original.oper_date
    FROM served
    JOIN (FROM turns WHERE NOT is_original) reversal
        ON reversal.deal = served.deal AND reversal.turn = served.turn + 1
    LEFT JOIN (FROM turns WHERE is_original) original
        ON original.deal = served.deal AND original.turn = taken + 1
        AND original.oper_date <= reversal.oper_date
)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
    row_number() OVER (PARTITION BY deal, oper_date ORDER BY turn) AS copy_no,
    original_date, (oper_date - original_date)::INT AS days_later
FROM turns JOIN served USING (deal, turn)
WHERE NOT is_original

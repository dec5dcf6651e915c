SELECT i.feed_seq AS internal_seq, c.feed_seq AS custodian_seq, coalesce(i.feed_date, c.feed_date) AS run_date,
       coalesce(i.pool_id, c.pool_id) AS pool_id, coalesce(i.security_id, c.security_id) AS security_id,
       CASE WHEN c.feed_seq IS NULL THEN 'MISSING_IN_CUSTODIAN' WHEN i.feed_seq IS NULL THEN 'MISSING_IN_INTERNAL'
            ELSE 'QUANTITY_MISMATCH' END AS break_type,
       coalesce(i.quantity, 0) AS internal_qty, coalesce(c.quantity, 0) AS custodian_qty,
       internal_qty - custodian_qty AS qty_diff
FROM internal_positions i
FULL JOIN custodian_positions c ON i.feed_date = c.feed_date AND i.pool_id IS NOT DISTINCT FROM c.pool_id
                               AND i.security_id IS NOT DISTINCT FROM c.security_id
WHERE break_type <> 'QUANTITY_MISMATCH' OR abs(qty_diff) > 0.01

WITH i AS (
    SELECT * FROM internal_positions WHERE feed_date = (SELECT max(feed_date) FROM internal_positions)
), c AS (
    SELECT * FROM custodian_positions WHERE feed_date = (SELECT max(feed_date) FROM internal_positions)
)
SELECT pool_id, security_id, i.quantity AS internal_qty, c.quantity AS custodian_qty,
       CASE WHEN c.feed_seq IS NULL THEN 'MISSING_IN_CUSTODIAN' WHEN i.feed_seq IS NULL THEN 'MISSING_IN_INTERNAL'
            ELSE 'QUANTITY_MISMATCH' END AS break_type
FROM i FULL JOIN c USING (pool_id, security_id)
WHERE break_type <> 'QUANTITY_MISMATCH' OR abs(i.quantity - c.quantity) > 0.01

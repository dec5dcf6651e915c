WITH books AS (
    SELECT 'internal_positions' AS feed, feed_seq, feed_date, pool_id, security_id FROM internal_positions
    UNION ALL
    SELECT 'custodian_positions', feed_seq, feed_date, pool_id, security_id FROM custodian_positions
)
SELECT feed, feed_seq, feed_date,
       security_id IS NOT NULL AND security_id NOT IN (SELECT security_id FROM securities_master) AS bad_security,
       pool_id IS NOT NULL AND pool_id NOT IN (SELECT pool_id FROM pools) AS bad_pool
FROM books

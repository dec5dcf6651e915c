-- uses: trade_status_upsert
SELECT trade_id, pool_id, security_id, quantity, settlement_date, last_feed_date,
       CASE WHEN settlement_date IS NOT NULL
            THEN greatest(0, (SELECT max(feed_date) FROM trades) - settlement_date) END::INT AS days_overdue
FROM trade_status_upsert WHERE status = 'PENDING'

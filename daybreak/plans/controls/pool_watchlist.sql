-- uses: recon_positions, recon_cash
WITH signals AS (
    SELECT run_date, pool_id, 'high' AS kind FROM recon_positions WHERE severity = 'HIGH'
    UNION ALL SELECT run_date, pool_id, 'cash' FROM recon_cash WHERE status = 'BREAK'
    UNION ALL SELECT feed_date, pool_id, 'failed' FROM trades WHERE status = 'FAILED'
    UNION ALL SELECT feed_date, pool_id, 'overdue' FROM trades WHERE status = 'PENDING' AND settlement_date < feed_date
)
SELECT run_date, pool_id, pool_name,
       count(*) FILTER (kind = 'high') AS high_breaks, count(*) FILTER (kind = 'cash') AS cash_breaks,
       count(*) FILTER (kind = 'failed') AS failed_trades, count(*) FILTER (kind = 'overdue') AS overdue_trades
FROM signals JOIN pools USING (pool_id) GROUP BY ALL

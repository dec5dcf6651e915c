-- uses: landed_deliveries, landed_records
FROM trades ANTI JOIN landed_deliveries USING (feed_date)
UNION ALL
SELECT feed_seq, feed_date, record['trade_id'], record['trade_date']::DATE, record['pool_id'], record['security_id'],
       record['side'], record['quantity']::DECIMAL(19,4), record['price']::DECIMAL(10,4),
       record['settlement_date']::DATE, record['status']
FROM landed_records WHERE table_name = 'trades'

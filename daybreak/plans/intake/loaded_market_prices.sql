-- uses: landed_deliveries, landed_records
FROM market_prices ANTI JOIN landed_deliveries USING (feed_date)
UNION ALL
SELECT feed_seq, feed_date, record['security_id'], record['price_date']::DATE, record['price']::DECIMAL(10,4),
       record['currency'], record['price_timestamp']::TIMESTAMP, record['source']
FROM landed_records WHERE table_name = 'market_prices'

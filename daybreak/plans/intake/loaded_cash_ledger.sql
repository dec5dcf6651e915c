-- uses: landed_deliveries, landed_records
FROM cash_ledger ANTI JOIN landed_deliveries USING (feed_date)
UNION ALL
SELECT feed_seq, feed_date, record['pool_id'], record['cash_date']::DATE, record['opening_cash']::DECIMAL(18,2),
       record['subscriptions']::DECIMAL(18,2), record['redemptions']::DECIMAL(18,2),
       record['trade_settlement']::DECIMAL(18,2), record['fees']::DECIMAL(18,2), record['closing_cash']::DECIMAL(18,2)
FROM landed_records WHERE table_name = 'cash_ledger'

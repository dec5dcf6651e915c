-- uses: landed_deliveries, landed_records
FROM custodian_positions ANTI JOIN landed_deliveries USING (feed_date)
UNION ALL
SELECT feed_seq, feed_date, record['pool_id'], record['security_id'], record['quantity']::DECIMAL(19,4),
       record['position_date']::DATE
FROM landed_records WHERE table_name = 'custodian_positions'

-- uses: landed_deliveries, landed_records
FROM fx_rates ANTI JOIN landed_deliveries USING (feed_date)
UNION ALL
SELECT feed_seq, feed_date, record['from_ccy'], record['to_ccy'], record['rate']::DECIMAL(7,6),
       record['rate_date']::DATE
FROM landed_records WHERE table_name = 'fx_rates'

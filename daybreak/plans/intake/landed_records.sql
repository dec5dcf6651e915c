-- Sequence numbers only have to be unused, and to rise with the line ids.
-- uses: sound_records, landed_deliveries
SELECT line_id + (1::BIGINT << 61) AS feed_seq, feed_date, table_name, record
FROM sound_records SEMI JOIN landed_deliveries USING (feed_date, delivery)

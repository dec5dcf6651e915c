-- uses: feed_totals_on_loaded_feeds, landed_deliveries
SELECT feed, feed_date, delivery, row_count, control_total
FROM feed_totals_on_loaded_feeds LEFT JOIN landed_deliveries USING (feed_date)

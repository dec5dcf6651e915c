-- Each delivery's state once all are complete, with what the store then holds for its date.
-- uses: delivery_verdicts, landed_deliveries, delivered_files, feed_totals_on_loaded_feeds
SELECT feed_date, judged.delivery, feed,
       CASE WHEN verdict <> 'ACCEPTED' THEN verdict
            WHEN judged.delivery < landed.delivery THEN 'SUPERSEDED' ELSE 'LANDED' END AS state,
       coalesce(row_count, 0) AS row_count, coalesce(control_total, 0) AS control_total
FROM delivery_verdicts judged
JOIN (SELECT table_name AS feed FROM delivered_files WHERE dated) ON true
LEFT JOIN landed_deliveries landed USING (feed_date)
LEFT JOIN feed_totals_on_loaded_feeds USING (feed, feed_date)

-- Trades are exported again for the delivered days, results from the first of those on, and the calendar if it grew.
-- uses: export_days_on_loaded_feeds, landed_deliveries, run_days, run_days_on_loaded_feeds
SELECT export_name, export_day,
       IF(CASE export_name
              WHEN 'fact_trade' THEN export_day IN (SELECT feed_date FROM landed_deliveries)
              WHEN 'dim_date' THEN (SELECT [min(run_date), max(run_date)] FROM run_days)
                  IS DISTINCT FROM (SELECT [min(run_date), max(run_date)] FROM run_days_on_loaded_feeds)
              ELSE export_day >= (SELECT min(feed_date) FROM landed_deliveries)
          END, 2, 1) AS revision,
       row_count AS stored_rows, row_count AS exported_rows, control_total, 'OK' AS state
FROM export_days_on_loaded_feeds

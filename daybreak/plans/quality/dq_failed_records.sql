-- uses: row_completeness, price_row_faults, position_row_faults
SELECT feed, feed_seq, 'schema_validation' AS check_name, feed_date FROM row_completeness WHERE incomplete
UNION ALL
SELECT 'market_prices', feed_seq, 'price_staleness', feed_date FROM price_row_faults WHERE stale
UNION ALL
SELECT 'market_prices', feed_seq, 'price_outlier', feed_date FROM price_row_faults WHERE non_positive OR moved
UNION ALL
SELECT 'market_prices', feed_seq, 'price_duplicate', feed_date FROM price_row_faults WHERE surplus
UNION ALL
SELECT feed, feed_seq, 'referential_integrity', feed_date FROM position_row_faults WHERE bad_security OR bad_pool

-- uses: feed_row_counts
WITH dates AS (
    SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS feed_date
    FROM feed_row_counts
), expected AS (
    SELECT feed_date, unnest(['market_prices', 'fx_rates', 'internal_positions',
                              'custodian_positions', 'trades', 'cash_ledger']) AS feed
    FROM dates WHERE isodow(feed_date) <= 5
)
SELECT feed_date AS business_date, string_agg(feed, ', ' ORDER BY feed) AS missing_feeds,
       count(*)::INT AS missing_count, bool_or(feed = 'internal_positions') AS needs_backfill
FROM expected ANTI JOIN feed_row_counts USING (feed, feed_date)
GROUP BY feed_date

SELECT 'market_prices' AS feed, feed_seq, feed_date, security_id IS NULL OR price IS NULL AS incomplete
FROM market_prices
UNION ALL
SELECT 'fx_rates', feed_seq, feed_date, from_ccy IS NULL OR to_ccy IS NULL OR rate IS NULL FROM fx_rates
UNION ALL
SELECT 'internal_positions', feed_seq, feed_date, pool_id IS NULL OR security_id IS NULL OR quantity IS NULL
FROM internal_positions
UNION ALL
SELECT 'custodian_positions', feed_seq, feed_date, pool_id IS NULL OR security_id IS NULL OR quantity IS NULL
FROM custodian_positions
UNION ALL
SELECT 'trades', feed_seq, feed_date,
       trade_id IS NULL OR security_id IS NULL OR quantity IS NULL OR price IS NULL OR status IS NULL
FROM trades
UNION ALL
SELECT 'cash_ledger', feed_seq, feed_date, pool_id IS NULL OR closing_cash IS NULL FROM cash_ledger

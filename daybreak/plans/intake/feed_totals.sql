WITH amounts AS (
    SELECT 'market_prices' AS feed, feed_date, price::DECIMAL(38,6) AS amount FROM market_prices
    UNION ALL SELECT 'fx_rates', feed_date, rate FROM fx_rates
    UNION ALL SELECT 'internal_positions', feed_date, quantity FROM internal_positions
    UNION ALL SELECT 'custodian_positions', feed_date, quantity FROM custodian_positions
    UNION ALL SELECT 'trades', feed_date, quantity FROM trades
    UNION ALL SELECT 'cash_ledger', feed_date, closing_cash FROM cash_ledger
)
SELECT feed, feed_date, count(*) AS row_count, coalesce(sum(amount), 0) AS control_total FROM amounts GROUP BY ALL

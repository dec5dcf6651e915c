-- uses: position_breaks_latest, price_gaps, duplicate_prices, pool_market_value, unsettled_trade_aging
-- uses: client_concentration, break_severity_check
WITH counted AS (
    SELECT 'position_breaks_latest' AS control_name, count(*) AS row_count FROM position_breaks_latest
    UNION ALL SELECT 'price_gaps', count(*) FROM price_gaps
    UNION ALL SELECT 'duplicate_prices', count(*) FROM duplicate_prices
    UNION ALL SELECT 'pool_market_value', count(*) FROM pool_market_value
    UNION ALL SELECT 'unsettled_trade_aging', count(*) FROM unsettled_trade_aging
    UNION ALL SELECT 'client_concentration', count(*) FROM client_concentration
    UNION ALL SELECT 'break_severity_check', count(*) FROM break_severity_check
)
SELECT control_name,
       CASE control_name WHEN 'duplicate_prices' THEN (SELECT max(feed_date) FROM market_prices)
                         WHEN 'unsettled_trade_aging' THEN (SELECT max(feed_date) FROM trades)
                         WHEN 'break_severity_check' THEN NULL
                         ELSE (SELECT max(feed_date) FROM internal_positions) END AS as_of,
       row_count
FROM counted

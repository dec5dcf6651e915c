SELECT feed_date, security_id, price_date, count(*) AS row_count
FROM market_prices WHERE feed_date = (SELECT max(feed_date) FROM market_prices)
GROUP BY ALL HAVING row_count > 1

SELECT DISTINCT security_id, pool_id
FROM internal_positions ANTI JOIN market_prices USING (feed_date, security_id)
WHERE feed_date = (SELECT max(feed_date) FROM internal_positions)

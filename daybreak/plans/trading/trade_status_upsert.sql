SELECT trade_id, min(feed_date) OVER (PARTITION BY trade_id) AS first_feed_date, feed_date AS last_feed_date,
       trade_date, pool_id, security_id, side, quantity, price, settlement_date, status
FROM trades WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY feed_date DESC, feed_seq DESC) = 1

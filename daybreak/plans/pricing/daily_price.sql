-- uses: daily_price_ticks
SELECT feed_date, security_id, total / (n * 10000) AS price, n AS valid_rows FROM daily_price_ticks

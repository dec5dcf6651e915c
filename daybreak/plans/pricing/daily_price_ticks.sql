SELECT feed_date, security_id, sum((price * 10000)::HUGEINT) AS total, count(*) AS n
FROM market_prices
WHERE security_id IS NOT NULL AND price > 0
GROUP BY ALL

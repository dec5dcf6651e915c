-- uses: price_walk
SELECT feed_date, security_id, total / (n * 10000) AS raw_price, good.day = feed_date AS accepted,
       good.total / (good.n * 10000) AS good_price, good.day AS good_date
FROM price_walk

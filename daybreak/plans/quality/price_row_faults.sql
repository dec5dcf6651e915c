WITH closes AS (
    SELECT * FROM market_prices
    QUALIFY row_number() OVER (PARTITION BY feed_date, security_id ORDER BY feed_seq DESC) = 1
)
SELECT p.feed_seq, p.feed_date,
       (p.price_timestamp::DATE < p.feed_date) IS TRUE AS stale,
       (p.price <= 0) IS TRUE AS non_positive,
       (p.price > 0 AND b.price > 0 AND 4 * abs(p.price - b.price) > b.price) IS TRUE AS moved,
       p.feed_seq < max(p.feed_seq) OVER (PARTITION BY p.feed_date, p.security_id, p.price_date) AS surplus
FROM market_prices p
LEFT JOIN closes b ON b.security_id = p.security_id
                  AND b.feed_date = p.feed_date - [3, 1, 1, 1, 1, 1, 2][isodow(p.feed_date)]

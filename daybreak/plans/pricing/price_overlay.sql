WITH standing AS (
    SELECT *, source IS NOT DISTINCT FROM 'VENDOR' AS preferred
    FROM market_prices
    WHERE security_id IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY security_id, price_date, preferred
                               ORDER BY feed_date DESC, feed_seq DESC) = 1
)
SELECT security_id, price_date, price, source, lead(price) OVER by_precedence AS replaced_price
FROM standing
WINDOW by_precedence AS (PARTITION BY security_id, price_date ORDER BY preferred DESC)
QUALIFY row_number() OVER by_precedence = 1

-- The value is taken to 14 places and read as text, which gives the nearest double.
-- uses: valued_positions
SELECT feed_seq, feed_date, pool_id, security_id, quantity, total / (n * 10000) AS price, price_basis, rate,
       (sign(value) * ((2 * abs(value) + shared) // (2 * shared)) || 'e-14')::DOUBLE AS market_value_cad
FROM valued_positions

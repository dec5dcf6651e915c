-- uses: holding_cents
SELECT pool_id, client_id, cents / 100 AS holding_value_cad,
       row_number() OVER (PARTITION BY pool_id ORDER BY cents DESC NULLS LAST, client_id)::INT AS rank_in_pool
FROM holding_cents WHERE holding_date = (SELECT max(feed_date) FROM internal_positions)

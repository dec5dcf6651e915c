-- uses: nav_cents
SELECT n.nav_date, n.pool_id, pools.pool_name, n.unit_price_millionths / 1000000 AS unit_price,
       p.unit_price_millionths / 1000000 AS prior_unit_price, unit_price / nullif(prior_unit_price, 0) AS price_ratio
FROM nav_cents n
JOIN pools ON pools.pool_id = n.pool_id
LEFT JOIN nav_cents p ON p.pool_id = n.pool_id AND p.nav_date = n.prior_date

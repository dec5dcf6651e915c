-- uses: nav_cents, pool_days
SELECT n.nav_date, n.pool_id, n.nav / 100 AS nav_cad, p.nav / 100 AS prior_nav_cad,
       coalesce(n.nav - p.nav, 0) / 100 AS daily_pnl_cad,
       (subscribed_cents - redeemed_cents) / 100 AS net_flows_cad,
       coalesce(n.nav - p.nav - subscribed_cents + redeemed_cents, 0) / 100 AS pnl_net_of_flows_cad
FROM nav_cents n
JOIN pool_days d ON d.pool_id = n.pool_id AND d.feed_date = n.nav_date
LEFT JOIN nav_cents p ON p.pool_id = n.pool_id AND p.nav_date = n.prior_date

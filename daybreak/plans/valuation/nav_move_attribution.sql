-- uses: nav_cents, pool_days, valued_positions, price_walk, daily_rates
WITH moved AS (
    SELECT v.* EXCLUDE (feed_date), d.feed_date, (quantity * 10000)::HUGEINT AS units,
           CASE WHEN m.security_id IS NULL THEN 'USD' ELSE m.currency END AS currency
    FROM valued_positions v
    JOIN (SELECT DISTINCT feed_date, prior_date FROM pool_days) d ON d.prior_date = v.feed_date
    LEFT JOIN securities_master m ON m.security_id = v.security_id
    WHERE value IS NOT NULL
), repriced AS (
    SELECT v.*, units * coalesce(w.good.total * (shared // w.good.n), v.total * (shared // v.n)) AS local_value,
           (coalesce(r.rate, 1) * 1000000)::HUGEINT AS new_rate_ticks
    FROM moved v
    LEFT JOIN daily_rates r ON r.feed_date = v.feed_date AND r.currency = v.currency
    ASOF LEFT JOIN price_walk w ON w.security_id = v.security_id AND w.feed_date <= v.feed_date
), totals AS (
    SELECT pool_id, feed_date, max(cent) AS old_cent, sum(value) AS was, sum(local_value * rate_ticks) AS at_new_prices,
           sum(local_value * new_rate_ticks) AS at_new_rates
    FROM repriced GROUP BY ALL
), effects AS (
    SELECT *, greatest(cent, old_cent) AS unit, subscribed_cents - redeemed_cents AS flows,
           [at_new_prices - was, at_new_rates - at_new_prices, value - coalesce(at_new_rates, 0)] AS wholes
    FROM pool_days LEFT JOIN totals USING (pool_id, feed_date)
), rounded AS (
    SELECT *, [coalesce(sign(x) * ((2 * abs(x) + unit) // (2 * unit)), 0) / 100 FOR x IN wholes] AS parts FROM effects
)
SELECT n.nav_date, n.pool_id, (n.nav - p.nav) / 100 AS daily_pnl_cad, parts[1] AS price_effect_cad,
       parts[2] AS fx_effect_cad, parts[3] AS position_effect_cad, flows / 100 AS net_flows_cad,
       (e.cash_cents - b.cash_cents - flows) / 100 AS other_cash_cad,
       (p.gross - p.nav - n.gross + n.nav) / 100 AS fee_effect_cad
FROM nav_cents n
JOIN nav_cents p ON p.pool_id = n.pool_id AND p.nav_date = n.prior_date
JOIN rounded e ON e.pool_id = n.pool_id AND e.feed_date = n.nav_date
JOIN pool_days b ON b.pool_id = p.pool_id AND b.feed_date = p.nav_date

-- uses: valued_positions, daily_price_ticks, daily_rates
SELECT v.feed_date, v.pool_id, max(cent) AS cent,
       sum((quantity * 10000)::HUGEINT
           * coalesce(p.total * (shared // p.n), (cost_basis_local * 10000)::HUGEINT * shared)
           * (CASE WHEN m.currency = 'CAD' THEN 1 ELSE coalesce(r.rate, 1.35) END * 1000000)::HUGEINT) AS value
FROM valued_positions v
JOIN securities_master m ON m.security_id = v.security_id
LEFT JOIN daily_price_ticks p ON p.feed_date = v.feed_date AND p.security_id = v.security_id
LEFT JOIN daily_rates r ON r.feed_date = v.feed_date AND r.currency = m.currency AND r.basis = 'SAME_DAY'
GROUP BY v.feed_date, v.pool_id

-- Values are whole numbers, of which a cent has `cent`: the denominator that all mean prices share.
-- uses: price_walk, daily_price_ticks, security_rates
WITH priced AS (
    SELECT i.*, w.good.day AS good_date, r.rate, r.rate_ticks,
           coalesce(w.good.total, (i.cost_basis_local * 10000)::HUGEINT) AS total, coalesce(w.good.n, 1) AS n,
           (SELECT coalesce(list_reduce(list(DISTINCT n), lambda a, b: lcm(a, b)), 1) FROM daily_price_ticks) AS shared
    FROM internal_positions i
    JOIN security_rates r ON r.feed_date = i.feed_date AND r.security_id IS NOT DISTINCT FROM i.security_id
    ASOF LEFT JOIN price_walk w ON w.security_id = i.security_id AND w.feed_date <= i.feed_date
)
SELECT *, (quantity * 10000)::HUGEINT * total * (shared // n) * rate_ticks AS value,
       shared::HUGEINT * 1000000000000 AS cent,
       CASE WHEN good_date IS NULL THEN 'COST' WHEN good_date = feed_date THEN 'MARKET'
            ELSE 'CARRIED' END AS price_basis
FROM priced

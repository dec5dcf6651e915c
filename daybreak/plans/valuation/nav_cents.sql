-- uses: run_days, pool_days
WITH RECURSIVE gross AS (
    SELECT *, value + cash_cents * cent AS whole, sign(whole) * ((2 * abs(whole) + cent) // (2 * cent)) AS gross
    FROM pool_days
), chain AS (
    SELECT pool_id, feed_date AS nav_date, prior_date, gross,
           gross - sign(gross * bps) * ((abs(gross * bps) + 1825000) // 3650000) AS nav
    FROM gross WHERE prior_date NOT IN (SELECT run_date FROM run_days)
    UNION ALL
    SELECT g.pool_id, g.feed_date, g.prior_date, g.gross,
           g.gross - sign(c.nav * bps) * ((abs(c.nav * bps) + 1825000) // 3650000)
    FROM chain c JOIN gross g ON g.pool_id = c.pool_id AND g.prior_date = c.nav_date
), register AS (
    SELECT pool_id, sum(units_held) AS units, sum((units_held * 10000)::HUGEINT) AS ticks
    FROM client_allocations GROUP BY pool_id
)
SELECT chain.*, coalesce(units, 0)::DECIMAL(29,4) AS units_outstanding,
       CASE WHEN ticks <> 0 THEN sign(nav) * sign(ticks) * ((200000000 * abs(nav) + abs(ticks)) // (2 * abs(ticks)))
            ELSE 0 END AS unit_price_millionths
FROM chain LEFT JOIN register USING (pool_id)

-- uses: paired_breaks, daily_price_ticks, security_rates
WITH costs AS (
    SELECT feed_date, security_id, sum((cost_basis_local * 10000)::HUGEINT) AS total, count(*) AS n
    FROM internal_positions WHERE cost_basis_local IS NOT NULL GROUP BY ALL
), impacts AS (
    SELECT b.* EXCLUDE (internal_seq, custodian_seq),
           (abs(qty_diff) * 10000)::HUGEINT * coalesce(p.total, c.total, 0) * r.rate_ticks AS impact,
           coalesce(p.n, c.n, 1)::HUGEINT * 1000000000000 AS cent
    FROM paired_breaks b
    JOIN security_rates r ON r.feed_date = b.run_date AND r.security_id IS NOT DISTINCT FROM b.security_id
    LEFT JOIN daily_price_ticks p ON p.feed_date = b.run_date AND p.security_id = b.security_id
    LEFT JOIN costs c ON c.feed_date = b.run_date AND c.security_id = b.security_id
)
SELECT * EXCLUDE (impact, cent), sign(impact) * ((2 * abs(impact) + cent) // (2 * cent)) AS impact_cents,
       CASE WHEN impact >= 100000000 * cent THEN 'HIGH' WHEN impact >= 10000000 * cent THEN 'MEDIUM'
            ELSE 'LOW' END AS severity
FROM impacts

-- Amounts are in units of 1e-14 CAD.
-- uses: recon_cash, daily_rates
WITH reports AS (
    SELECT t.*, t.status IS NOT DISTINCT FROM 'SETTLED' AS settled,
           CASE WHEN m.security_id IS NULL THEN 'USD' ELSE m.currency END AS currency
    FROM trades t LEFT JOIN securities_master m USING (security_id)
), rated AS (
    SELECT *, CASE WHEN side = 'SELL' THEN 1 ELSE -1 END * (quantity * 10000)::HUGEINT * (price * 10000)::HUGEINT
                  * (coalesce(rate, 1) * 1000000)::HUGEINT AS proceeds,
           settled AND trade_id IS NOT NULL
               AND row_number() OVER (PARTITION BY feed_date, pool_id, trade_id, settled ORDER BY feed_seq) > 1 AS again
    FROM reports LEFT JOIN daily_rates USING (feed_date, currency)
), gathered AS (
    SELECT b.feed_seq, b.run_date, b.pool_id, b.identity_diff, b.settlement_diff, b.continuity_diff,
           (c.trade_settlement::DECIMAL(22,2) * 100)::HUGEINT * 1000000000000 AS booked,
           count(*) FILTER (settled) AS settled_trades, count(*) FILTER (NOT settled) AS other_trades,
           count(*) FILTER (settled AND (quantity IS NULL OR price IS NULL)) AS incomplete_trades,
           count(*) FILTER (settled AND currency IS DISTINCT FROM 'CAD' AND basis IS DISTINCT FROM 'SAME_DAY')
               AS fallback_rate_trades,
           count(*) FILTER (again) AS repeated_trades,
           coalesce(sum(proceeds) FILTER (settled), 0) AS with_repeats,
           CASE WHEN count(*) FILTER (settled AND NOT again AND proceeds IS NULL) = 0
                THEN coalesce(sum(proceeds) FILTER (settled AND NOT again), 0) END AS without_repeats
    FROM recon_cash b JOIN cash_ledger c USING (feed_seq)
    LEFT JOIN rated t ON t.feed_date = b.run_date AND t.pool_id = b.pool_id
    WHERE b.status = 'BREAK' GROUP BY ALL
)
SELECT feed_seq, run_date, pool_id,
       CASE WHEN abs(identity_diff) < 0.05 THEN [] ELSE ['IDENTITY'] END
           || CASE WHEN incomplete_trades = 0 AND abs(booked - with_repeats) < 100000000000000 THEN []
                   ELSE ['SETTLEMENT'] END
           || CASE WHEN abs(continuity_diff) < 0.05 THEN [] ELSE ['CONTINUITY'] END AS failed_tests,
       settlement_diff, settled_trades, other_trades, incomplete_trades, fallback_rate_trades, repeated_trades,
       ((sign(booked - without_repeats) * ((abs(booked - without_repeats) + 5000000000) // 10000000000))::DECIMAL(32,0)
           * 0.0001)::DECIMAL(32,4) AS diff_without_repeats
FROM gathered

-- Each settled trade's proceeds, in units of 1e-14 CAD.
-- uses: security_rates
SELECT t.feed_date, t.pool_id,
       CASE WHEN side = 'SELL' THEN 1 ELSE -1 END
           * (quantity * 10000)::HUGEINT * (price * 10000)::HUGEINT * rate_ticks AS proceeds
FROM trades t
JOIN security_rates r ON r.feed_date = t.feed_date AND r.security_id IS NOT DISTINCT FROM t.security_id
WHERE status = 'SETTLED'

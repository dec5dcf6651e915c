-- uses: daily_rates
WITH mentioned AS (
    SELECT feed_date, security_id FROM internal_positions
    UNION SELECT feed_date, security_id FROM custodian_positions
    UNION SELECT feed_date, security_id FROM trades
)
SELECT x.*, coalesce(r.rate, 1)::DECIMAL(7,6) AS rate, (coalesce(r.rate, 1) * 1000000)::HUGEINT AS rate_ticks
FROM mentioned x
LEFT JOIN securities_master m ON m.security_id = x.security_id
LEFT JOIN daily_rates r ON r.feed_date = x.feed_date
                       AND r.currency = CASE WHEN m.security_id IS NULL THEN 'USD' ELSE m.currency END

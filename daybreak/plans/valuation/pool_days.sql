-- uses: run_days, valued_positions, standing_cash
WITH spine AS (
    SELECT pool_id, coalesce(mgmt_fee_bps, 0) AS bps, unnest((SELECT list(run_date) FROM run_days)) AS feed_date
    FROM pools
), held AS (
    SELECT pool_id, feed_date, sum(value) AS value, max(cent) AS cent FROM valued_positions GROUP BY ALL
)
SELECT pool_id, feed_date, bps, coalesce(value, 0) AS value, coalesce(cent, 1) AS cent,
       (coalesce(closing_cash, 0)::DECIMAL(22,2) * 100)::HUGEINT AS cash_cents,
       (coalesce(subscriptions, 0)::DECIMAL(22,2) * 100)::HUGEINT AS subscribed_cents,
       (coalesce(redemptions, 0)::DECIMAL(22,2) * 100)::HUGEINT AS redeemed_cents,
       feed_date - [3, 1, 1, 1, 1, 1, 2][isodow(feed_date)] AS prior_date
FROM spine LEFT JOIN held USING (pool_id, feed_date) LEFT JOIN standing_cash USING (pool_id, feed_date)

-- uses: pool_days, settled_proceeds
WITH traded AS (
    SELECT pool_id, feed_date, sum(proceeds) AS proceeds FROM settled_proceeds GROUP BY ALL
), amounts AS (
    SELECT pool_id, feed_date, subscribed_cents, redeemed_cents,
           coalesce(sign(proceeds) * ((abs(proceeds) + 500000000000) // 1000000000000), 0) AS settled,
           sign(value * bps) * ((abs(value * bps) + 1825000 * cent) // (3650000 * cent)) AS fee,
           sign(value) * ((3 * abs(value) + 50 * cent) // (100 * cent)) AS buffer,
           subscribed_cents - redeemed_cents + settled - fee AS net
    FROM pool_days LEFT JOIN traded USING (pool_id, feed_date)
), balances AS (
    SELECT *, first_value(buffer) OVER so_far + sum(net) OVER so_far AS closing
    FROM amounts WINDOW so_far AS (PARTITION BY pool_id ORDER BY feed_date)
)
SELECT feed_date AS cash_date, pool_id, (closing - net) / 100 AS opening_cash,
       subscribed_cents / 100 AS subscriptions, redeemed_cents / 100 AS redemptions,
       settled / 100 AS trade_settlement, fee / 100 AS fees, closing / 100 AS closing_cash
FROM balances

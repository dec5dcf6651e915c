-- uses: settled_proceeds, standing_cash
WITH expected AS (
    SELECT feed_date, pool_id, CASE WHEN bool_and(proceeds IS NOT NULL) THEN sum(proceeds) END AS amount
    FROM settled_proceeds GROUP BY feed_date, pool_id
), compared AS (
    SELECT c.feed_seq, c.feed_date AS run_date, c.pool_id, c.closing_cash,
           c.opening_cash::DECIMAL(22,2) + c.subscriptions - c.redemptions + c.trade_settlement - c.fees
               - c.closing_cash AS unbalanced,
           (c.trade_settlement::DECIMAL(22,2) * 100)::HUGEINT * 1000000000000
               - CASE WHEN e.pool_id IS NULL THEN 0 ELSE e.amount END AS unsettled,
           CASE WHEN p.pool_id IS NULL THEN 0 ELSE c.opening_cash::DECIMAL(22,2) - p.closing_cash END AS jumped
    FROM cash_ledger c
    LEFT JOIN expected e ON e.feed_date = c.feed_date AND e.pool_id = c.pool_id
    LEFT JOIN standing_cash p ON p.pool_id = c.pool_id
                             AND p.feed_date = c.feed_date - [3, 1, 1, 1, 1, 1, 2][isodow(c.feed_date)]
)
SELECT feed_seq, run_date, pool_id, closing_cash, unbalanced::DECIMAL(22,2) AS identity_diff,
       ((sign(unsettled) * ((abs(unsettled) + 5000000000) // 10000000000))::DECIMAL(32,0) * 0.0001)::DECIMAL(32,4)
           AS settlement_diff,
       jumped::DECIMAL(22,2) AS continuity_diff,
       CASE WHEN abs(unbalanced) < 0.05 AND abs(unsettled) < 100000000000000 AND abs(jumped) < 0.05
            THEN 'OK' ELSE 'BREAK' END AS status
FROM compared

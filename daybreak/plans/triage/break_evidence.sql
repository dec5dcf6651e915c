-- uses: recon_exceptions, daily_price_ticks
WITH asked AS (
    SELECT DISTINCT run_date, security_id FROM recon_exceptions
), recent AS (
    SELECT a.run_date, t.*
    FROM asked a JOIN trades t ON t.security_id = a.security_id AND t.feed_date <= a.run_date
    QUALIFY row_number() OVER (PARTITION BY a.run_date, a.security_id ORDER BY feed_date DESC, feed_seq DESC) <= 6
), traded AS (
    SELECT run_date, security_id, bool_or(status = 'PENDING') AS pending,
           list({'trade_id': trade_id, 'trade_date': trade_date, 'side': side, 'quantity': quantity,
                 'status': status, 'settlement_date': settlement_date}
                ORDER BY feed_date DESC, feed_seq DESC) AS reports
    FROM recent GROUP BY run_date, security_id
), priced AS (
    SELECT p.feed_date AS run_date, p.security_id, count(*) AS quotes,
           bool_or(price_timestamp::DATE < p.feed_date) AS stale, bool_or(price <= 0) AS non_positive,
           bool_or(price > 0 AND 4 * abs((price * 10000)::HUGEINT * b.n - b.total) > b.total) AS outlier
    FROM market_prices p
    LEFT JOIN daily_price_ticks b ON b.security_id = p.security_id
                                 AND b.feed_date = p.feed_date - [3, 1, 1, 1, 1, 1, 2][isodow(p.feed_date)]
    GROUP BY p.feed_date, p.security_id
), named AS (
    SELECT break_id, run_date, e.security_id,
           CASE WHEN m.security_id IS NULL THEN e.security_id ELSE m.name END AS security_name,
           CASE WHEN m.security_id IS NULL THEN 'USD' ELSE m.currency END AS currency
    FROM recon_exceptions e LEFT JOIN securities_master m ON m.security_id = e.security_id
)
SELECT named.*, pending IS TRUE AS has_pending_trade, quotes IS NULL AS price_missing,
       stale IS TRUE AS price_stale, outlier IS TRUE AS price_outlier,
       (stale OR outlier OR non_positive) IS TRUE AS price_bad,
       currency IS DISTINCT FROM 'CAD' AND NOT EXISTS (
           SELECT 1 FROM fx_rates f WHERE f.feed_date = named.run_date AND f.from_ccy = named.currency
       ) AS fx_missing,
       coalesce(reports, []) AS recent_trades
FROM named LEFT JOIN traded USING (run_date, security_id) LEFT JOIN priced USING (run_date, security_id)

-- The seven standing controls, on the stored tables. Each finds its own as-of day.

-- Quantity breaks between the two books.
WITH book AS (
    SELECT * FROM fact_position_internal WHERE feed_date = (SELECT max(feed_date) FROM fact_position_internal)
), custody AS (
    SELECT * FROM fact_position_custodian WHERE feed_date = (SELECT max(feed_date) FROM fact_position_internal)
)
SELECT pool_id, security_id, book.quantity AS internal_qty, custody.quantity AS custodian_qty,
       CASE WHEN custody.feed_seq IS NULL THEN 'MISSING_IN_CUSTODIAN'
            WHEN book.feed_seq IS NULL THEN 'MISSING_IN_INTERNAL' ELSE 'QUANTITY_MISMATCH' END AS break_type
FROM book FULL JOIN custody USING (pool_id, security_id)
WHERE book.feed_seq IS NULL OR custody.feed_seq IS NULL OR abs(book.quantity - custody.quantity) > :tolerance;

-- Holdings without a price row.
SELECT DISTINCT security_id, pool_id
FROM fact_position_internal
ANTI JOIN (SELECT security_id FROM fact_price WHERE feed_date = (SELECT max(feed_date) FROM fact_position_internal))
    USING (security_id)
WHERE feed_date = (SELECT max(feed_date) FROM fact_position_internal);

-- Securities that are priced more than once for the same date.
SELECT feed_date, security_id, price_date, count(*) AS row_count
FROM fact_price WHERE feed_date = (SELECT max(feed_date) FROM fact_price)
GROUP BY ALL HAVING row_count > 1;

-- Each pool's listed positions at the day's raw prices and rates.
WITH marks AS (
    SELECT feed_date, security_id, avg(double(price)) AS mean_price FROM fact_price
    WHERE price > 0 AND feed_date = (SELECT max(feed_date) FROM fact_position_internal) GROUP BY ALL
), rates AS (
    SELECT feed_date, from_ccy AS currency, max_by(rate, feed_seq) AS rate FROM fact_fx
    WHERE to_ccy = :base_currency AND rate IS NOT NULL GROUP BY ALL
), valued AS (
    SELECT pool_id, quantity * nvl(mean_price, cost_basis_local) AS local_value,
           IF(currency = :base_currency, 1, nvl(rate, :default_rate)) AS rate
    FROM fact_position_internal
    JOIN (SELECT security_id, currency FROM dim_security) USING (security_id)
    LEFT JOIN marks USING (feed_date, security_id)
    LEFT JOIN rates USING (feed_date, currency)
    WHERE feed_date = (SELECT max(feed_date) FROM fact_position_internal)
)
SELECT pool_id, round(sum(local_value * rate), 2) AS positions_value_cad FROM valued GROUP BY ALL;

-- Trades that are still pending after their settlement date.
SELECT * EXCEPT (feed_date, price), datediff(feed_date, settlement_date) AS days_overdue
FROM fact_trade
WHERE feed_date = (SELECT max(feed_date) FROM fact_trade) AND status = 'PENDING' AND settlement_date < feed_date;

-- Each pool's clients, by the value of their holding.
SELECT pool_id, client_id, holding_value_cad, row_number() OVER by_value AS rank_in_pool
FROM fact_client_holding WHERE holding_date = (SELECT max(holding_date) FROM fact_client_holding)
WINDOW by_value AS (PARTITION BY pool_id ORDER BY holding_value_cad DESC NULLS LAST, client_id);

-- Each exception's severity, worked out again from its stored impact.
SELECT break_id, pool_id, security_id, break_type, mv_impact_cad,
       IF(mv_impact_cad >= :high_impact, 'HIGH', IF(mv_impact_cad >= :medium_impact, 'MEDIUM', 'LOW'))
           AS computed_severity,
       severity AS stored_severity, severity = computed_severity AS agrees
FROM recon_exception;

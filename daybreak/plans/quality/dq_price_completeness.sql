WITH held AS (
    SELECT DISTINCT feed_date, security_id,
           security_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM market_prices p WHERE p.feed_date = i.feed_date AND p.security_id = i.security_id
           ) AS unpriced
    FROM internal_positions i
)
SELECT feed_date AS run_date, count(security_id) AS records_checked, count(*) FILTER (unpriced) AS records_failed,
       coalesce(array_to_string((list(security_id ORDER BY security_id) FILTER (unpriced))[:5], ', '), '')
           || CASE WHEN records_failed > 5 THEN '...' ELSE '' END AS first_missing
FROM held GROUP BY feed_date

SELECT feed_date, count(*) AS records, count(*) FILTER (security_id IS NULL OR price IS NULL) AS incomplete,
       count(*) FILTER (price_timestamp::DATE < feed_date) AS stale, count(*) FILTER (price <= 0) AS non_positive,
       count(*) - count(DISTINCT (security_id, price_date)) AS duplicates
FROM market_prices GROUP BY feed_date

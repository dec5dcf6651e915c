-- uses: scrubbed_prices
SELECT security_id, arg_max(good_price, feed_date) AS good_price, max(good_date) AS good_date,
       max(feed_date) AS last_priced_date, count(*) FILTER (accepted) AS accepted_days,
       count(*) FILTER (NOT accepted) AS rejected_days
FROM scrubbed_prices GROUP BY security_id

WITH dates AS (
    SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS d
    FROM internal_positions
)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS calendar_date,
       year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
       (isodow(d) <= 5)::INT AS is_business_day,
       (SELECT max(e.d) FROM dates e WHERE e.d < dates.d AND isodow(e.d) <= 5) AS prior_business_day
FROM dates

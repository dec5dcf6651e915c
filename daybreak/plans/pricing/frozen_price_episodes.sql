-- uses: price_walk, valued_positions
WITH exposure AS (
    SELECT feed_date, security_id, sum((quantity * 10000)::HUGEINT * rate_ticks) AS units
    FROM valued_positions GROUP BY ALL
), walked AS (
    SELECT *, step = max(step) OVER (PARTITION BY security_id) AS is_latest,
           coalesce(units, 0) * (good.total * n - total * good.n) AS whole,
           good.n::HUGEINT * n * 1000000000000 AS cent, sign(whole) * ((2 * abs(whole) + cent) // (2 * cent)) AS gap
    FROM price_walk LEFT JOIN exposure USING (feed_date, security_id)
)
SELECT security_id, min(feed_date) AS first_date, max(feed_date) AS last_date, count(*)::INT AS rejected_days,
       good.total / (good.n * 10000) AS good_price, good.day AS good_date,
       arg_max(total / (n * 10000), step) AS last_raw_price, bool_or(is_latest) AS still_frozen,
       arg_max(gap / 100, step) AS last_gap_cad, max(abs(gap)) / 100 AS peak_gap_cad
FROM walked WHERE good.day <> feed_date
GROUP BY security_id, good

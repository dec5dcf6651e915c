-- uses: run_days, nav_cents
WITH daily AS (
    SELECT unnest((SELECT list(run_date) FROM run_days)) AS nav_date, * FROM client_allocations
), valued AS (
    SELECT daily.*, (units_held * 10000)::HUGEINT * coalesce(unit_price_millionths, 0) AS value
    FROM daily LEFT JOIN nav_cents USING (nav_date, pool_id)
)
SELECT nav_date AS holding_date, client_id, pool_id, units_held,
       sign(value) * ((abs(value) + 50000000) // 100000000) AS cents
FROM valued

-- Each value is taken to 14 places and read as text, which gives the nearest double.
-- uses: valued_positions, same_day_values
WITH summed AS (
    SELECT feed_date, pool_id, count(*) AS positions,
           count(*) FILTER (price_basis = 'CARRIED') AS carried_positions,
           count(*) FILTER (price_basis = 'COST') AS cost_positions,
           max(shared) AS shared,
           [sum(v.value), sum(v.value) FILTER (price_basis <> 'MARKET'), max(s.value)] AS sums
    FROM valued_positions v LEFT JOIN same_day_values s USING (feed_date, pool_id)
    WHERE pool_id IS NOT NULL
    GROUP BY feed_date, pool_id
), converted AS (
    SELECT * EXCLUDE (shared, sums),
           list_transform(sums, lambda x:
               (coalesce(sign(x) * ((2 * abs(x) + shared) // (2 * shared)), 0) || 'e-14')::DOUBLE) AS amounts
    FROM summed
)
SELECT * EXCLUDE (amounts),
       amounts[1] AS scrubbed_value_cad, amounts[2] AS fallback_value_cad, amounts[3] AS same_day_value_cad
FROM converted

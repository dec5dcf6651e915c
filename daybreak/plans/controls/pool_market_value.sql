-- uses: same_day_values
SELECT pool_id, sign(value) * ((2 * abs(value) + cent) // (2 * cent)) / 100 AS positions_value_cad
FROM same_day_values WHERE feed_date = (SELECT max(feed_date) FROM internal_positions)

-- uses: daily_rates
SELECT * FROM daily_rates
WHERE feed_date IN (SELECT feed_date FROM fx_rates UNION SELECT feed_date FROM internal_positions)

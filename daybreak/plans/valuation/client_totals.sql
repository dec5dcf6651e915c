-- uses: holding_cents
SELECT client_name, count(DISTINCT client_id) AS client_count, count(*) AS holdings, sum(cents) / 100 AS total_value_cad
FROM holding_cents JOIN client_master USING (client_id)
WHERE holding_date = (SELECT max(feed_date) FROM internal_positions)
GROUP BY client_name

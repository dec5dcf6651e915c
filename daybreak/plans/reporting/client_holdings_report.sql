-- uses: holding_cents
SELECT holding_date, client_id, pool_id, client_name, pool_name, units_held, cents / 100 AS holding_value_cad,
       row_number() OVER (PARTITION BY holding_date ORDER BY cents DESC NULLS LAST, client_id, pool_id)::INT AS line_no
FROM holding_cents JOIN client_master USING (client_id) LEFT JOIN pools USING (pool_id)

-- uses: holding_cents
SELECT * EXCLUDE (cents), cents / 100 AS holding_value_cad FROM holding_cents

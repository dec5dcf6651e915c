SELECT * FROM cash_ledger QUALIFY row_number() OVER (PARTITION BY feed_date, pool_id ORDER BY feed_seq DESC) = 1

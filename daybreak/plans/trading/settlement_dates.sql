SELECT feed_seq, trade_id, trade_date, settlement_date,
       trade_date + [2, 2, 2, 4, 4, 3, 2][isodow(trade_date)] AS expected_settlement_date,
       (settlement_date - expected_settlement_date)::INT AS days_off
FROM trades

SELECT feed_seq, feed_date,
       row_number() OVER (PARTITION BY feed_date ORDER BY trade_id NULLS FIRST, feed_seq)::INT AS line_no,
       * EXCLUDE (feed_seq, feed_date),
       CASE status WHEN 'FAILED' THEN 'high' WHEN 'PENDING' THEN 'warn' ELSE 'none' END AS attention
FROM trades

SELECT feed_date, status, count(*) AS trade_rows, count(DISTINCT trade_id) AS distinct_trades FROM trades GROUP BY ALL

SELECT * EXCLUDE (feed_date, price), (feed_date - settlement_date)::INT AS days_overdue
FROM trades WHERE feed_date = (SELECT max(feed_date) FROM trades) AND status = 'PENDING' AND days_overdue > 0

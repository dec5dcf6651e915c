SELECT DISTINCT feed_date AS run_date FROM internal_positions

-- uses: position_rollforward
WITH booked AS (
    SELECT feed_date AS position_date, pool_id, security_id, quantity FROM internal_positions
    WHERE pool_id IS NOT NULL AND security_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_date, pool_id, security_id ORDER BY feed_seq DESC) = 1
)
SELECT position_date, pool_id, security_id, coalesce(b.quantity, 0) AS book_qty,
       coalesce(r.quantity, 0) AS rolled_qty, book_qty - rolled_qty AS qty_diff
FROM booked b FULL JOIN position_rollforward r USING (position_date, pool_id, security_id)
WHERE abs(qty_diff) > 0.01

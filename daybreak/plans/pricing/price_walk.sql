-- uses: daily_price_ticks
WITH RECURSIVE quotes AS (
    SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY feed_date) AS step FROM daily_price_ticks
), walk AS (
    SELECT *, {'day': feed_date, 'total': total, 'n': n} AS good FROM quotes WHERE step = 1
    UNION ALL
    SELECT q.*, CASE WHEN 4 * abs(q.total * w.good.n - w.good.total * q.n) <= w.good.total * q.n
                     THEN {'day': q.feed_date, 'total': q.total, 'n': q.n} ELSE w.good END
    FROM walk w JOIN quotes q ON q.security_id = w.security_id AND q.step = w.step + 1
)
SELECT * FROM walk

-- The pack's summary section.
-- uses: run_status, sized_breaks
SELECT run_date, dq_score, total_nav AS total_nav_cad, breaks_high,
       (SELECT count(*) FROM sized_breaks b WHERE b.run_date = s.run_date AND severity = 'MEDIUM') AS breaks_medium,
       (SELECT count(*) FROM sized_breaks b WHERE b.run_date = s.run_date AND severity = 'LOW') AS breaks_low,
       (SELECT count(*) FROM trades WHERE feed_date = run_date) AS trades_total,
       (SELECT count(*) FROM trades WHERE feed_date = run_date AND status = 'FAILED') AS trades_failed,
       (SELECT count(*) FROM trades WHERE feed_date = run_date AND status = 'PENDING') AS trades_pending
FROM run_status s

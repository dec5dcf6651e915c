-- uses: business_calendar, run_status, dq_trend, sized_breaks
SELECT calendar_date, max(total_nav) AS total_nav_cad, max(trend_score) AS dq_score,
       max(failed_records) AS failed_dq_records, count(severity) AS open_breaks,
       count(*) FILTER (severity = 'HIGH') AS high_breaks, coalesce(sum(impact_cents), 0) / 100 AS mv_impact_cad,
       (SELECT count(*) FROM trades WHERE feed_date = calendar_date AND status = 'PENDING') AS pending_trades
FROM business_calendar
LEFT JOIN run_status s ON s.run_date = calendar_date
LEFT JOIN dq_trend q ON q.run_date = calendar_date
LEFT JOIN sized_breaks b ON b.run_date = calendar_date
GROUP BY calendar_date

-- uses: run_status, business_calendar
SELECT calendar_date AS run_date, dq_score, breaks, breaks_high, total_nav,
       CASE WHEN s.run_date IS NULL THEN 'MISSING' WHEN breaks_high > 0 THEN 'ATTENTION' ELSE 'OK' END AS status
FROM business_calendar LEFT JOIN run_status s ON s.run_date = calendar_date
WHERE is_business_day = 1 OR s.run_date IS NOT NULL

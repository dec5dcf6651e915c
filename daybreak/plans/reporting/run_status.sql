-- uses: dq_trend, nav_trend, sized_breaks
SELECT run_date, dq_score, count(severity) AS breaks, count(*) FILTER (severity = 'HIGH') AS breaks_high,
       coalesce(max(total_nav), 0) AS total_nav
FROM dq_trend LEFT JOIN nav_trend USING (run_date) LEFT JOIN sized_breaks USING (run_date)
GROUP BY run_date, dq_score

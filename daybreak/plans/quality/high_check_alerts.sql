-- uses: dq_results, dq_scorecard
SELECT run_date, check_name, records_checked, records_failed, pass_rate, overall_score AS dq_score,
       overall_score >= 95 AS looks_healthy
FROM dq_results JOIN dq_scorecard USING (run_date)
WHERE severity = 'HIGH' AND records_failed > 0

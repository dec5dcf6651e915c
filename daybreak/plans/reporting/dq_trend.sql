-- uses: dq_scorecard
SELECT run_date, overall_score AS dq_score, trend_score, failed_records FROM dq_scorecard

-- uses: dq_results
SELECT run_date, (((sum(pass_rate) * 10000)::BIGINT + 35) // 70 * 0.1)::DECIMAL(4,1) AS overall_score,
       (sum(pass_rate) * 10000)::BIGINT / 700 AS trend_score, sum(records_failed)::BIGINT AS failed_records,
       list({'check_name': check_name, 'severity': severity, 'pass_rate': pass_rate,
             'records_checked': records_checked, 'records_failed': records_failed} ORDER BY check_name) AS by_check
FROM dq_results GROUP BY run_date

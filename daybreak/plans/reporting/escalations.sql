-- uses: run_status
SELECT run_date, 'HIGH_BREAK' AS rule_name, 'Reconciliation team lead' AS escalate_to,
       breaks_high::DECIMAL(20,1) AS observed, run_date AS due_date
FROM run_status WHERE breaks_high > 0
UNION ALL
SELECT run_date, 'LOW_DQ_SCORE', 'Data Management', dq_score, run_date FROM run_status WHERE dq_score < 90

-- uses: exception_report
SELECT run_date, line_no AS impact_rank, break_id, pool_id, security_id, break_type, mv_impact_cad, severity,
       root_cause, owner_team
FROM exception_report WHERE line_no <= 5

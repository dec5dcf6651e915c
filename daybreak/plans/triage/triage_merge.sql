-- uses: triaged_exceptions, validate_analyses
WITH standing AS (
    SELECT * FROM validate_analyses JOIN break_analyses USING (analysis_id)
    WHERE verdict = 'VALID'
    QUALIFY row_number() OVER (PARTITION BY run_date, pool_id, security_id
                               ORDER BY received_at DESC, analysis_id DESC) = 1
)
SELECT break_id, run_date, CASE WHEN analysis_id IS NULL THEN 'rule_based' ELSE 'llm' END AS mode, analysis_id,
       coalesce(s.root_cause, e.root_cause) AS root_cause, coalesce(s.owner_team, e.owner_team) AS owner_team,
       coalesce(s.priority, e.priority) AS priority, s.resolution_note AS analysis_note, status
FROM triaged_exceptions e LEFT JOIN standing s USING (run_date, pool_id, security_id)

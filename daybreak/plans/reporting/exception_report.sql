-- Leaves out the wording in resolution_note.
-- uses: triaged_exceptions
SELECT break_id, run_date,
       row_number() OVER (PARTITION BY run_date ORDER BY mv_impact_cad DESC, break_id)::INT AS line_no,
       pool_id, security_id, break_type, qty_diff, mv_impact_cad, severity, priority, root_cause, owner_team, status,
       CASE severity WHEN 'HIGH' THEN 'high' WHEN 'MEDIUM' THEN 'warn' ELSE 'none' END AS attention
FROM triaged_exceptions

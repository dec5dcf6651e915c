-- uses: triage_merge, break_triage
SELECT break_id, analysis_id, m.root_cause, m.owner_team, m.priority, r.root_cause AS rule_root_cause,
       m.root_cause <> r.root_cause AS overruled
FROM triage_merge m JOIN break_triage r USING (break_id)
WHERE mode = 'llm'

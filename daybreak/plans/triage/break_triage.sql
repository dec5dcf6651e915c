-- Leaves out the wording in resolution_note.
-- uses: triaged_exceptions
SELECT break_id, run_date, root_cause, owner_team, priority, status FROM triaged_exceptions

-- uses: current_issues, ticket_changes
SELECT * FROM ticket_archive ANTI JOIN ticket_changes USING (ticket_id)
UNION ALL
SELECT i.*, customer, comments FROM current_issues i JOIN ticket_changes USING (ticket_id)

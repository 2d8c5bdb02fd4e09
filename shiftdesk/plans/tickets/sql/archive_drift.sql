-- uses: current_issues, ticket_changes
WITH archived AS (
    SELECT ticket_id, count(*) AS archive_rows, count(DISTINCT a) AS variants,
           any_value(status) AS status, any_value(assignee) AS assignee
    FROM ticket_archive a
    GROUP BY ALL
)
SELECT ticket_id,
       CASE WHEN a.ticket_id IS NULL THEN 'not_archived'
            WHEN i.ticket_id IS NULL THEN 'not_in_tracker'
            WHEN i.ticket_id IN (SELECT c.ticket_id FROM ticket_changes c) THEN 'pending'
            WHEN variants > 1 THEN 'conflicting'
            WHEN a.status IS DISTINCT FROM i.status THEN 'status_drift'
            WHEN a.assignee IS DISTINCT FROM i.assignee THEN 'assignee_drift'
            ELSE 'in_step' END AS verdict,
       coalesce(archive_rows, 0) AS archive_rows, i.status AS current_status
FROM archived a FULL JOIN current_issues i USING (ticket_id)

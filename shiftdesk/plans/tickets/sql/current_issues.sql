-- uses: flat_snapshots
SELECT ticket_id, issuetype, status, summary, description, created, resolutiondate, assignee
FROM flat_snapshots
WHERE is_current

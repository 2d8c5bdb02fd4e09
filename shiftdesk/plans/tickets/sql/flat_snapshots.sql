-- Each snapshot as a flat row, with its text for the customer and whether it is its ticket's latest.
SELECT snapshot_id, ticket_id, fetched_at, issue.issuetype.name AS issuetype, issue.status.name AS status,
       issue.summary AS summary, issue.status.description AS description,
       try_cast(regexp_extract(issue.created, '^\d{4}-\d\d-\d\d') AS DATE) AS created,
       try_cast(regexp_extract(issue.resolutiondate, '^\d{4}-\d\d-\d\d') AS DATE) AS resolutiondate,
       issue.assignee AS assignee, comments, attachments,
       [coalesce(c.author, 'None') || ': ' || c.body || chr(10) FOR c IN comments IF contains(c.body, '#S')] AS lines,
       replace(coalesce(array_to_string(lines, ''), ''), 'Desk Bot: Customer writes', 'Customer writes') AS digest,
       row_number() OVER (PARTITION BY ticket_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1 AS is_current
FROM issues

-- uses: mail_screening, mail_ticket_links
WITH archive AS (
    FROM ticket_archive
    UNION ALL BY NAME
    SELECT coalesce(ticket_id, 'BI-MAIL-' || message_id) AS ticket_id, message_id,
           'Task' AS issuetype, 'Open' AS status, summary, customer
    FROM mail_ticket_links JOIN mail_screening USING (message_id)
    WHERE state IN ('linked', 'pending')
), tracker AS (
    SELECT ticket_id, issue.issuetype.name AS issuetype, issue.status.name AS status,
           issue.summary AS summary, issue.status.description AS description,
           try_cast(regexp_extract(issue.created, '^\d{4}-\d\d-\d\d') AS DATE) AS created,
           try_cast(regexp_extract(issue.resolutiondate, '^\d{4}-\d\d-\d\d') AS DATE) AS resolutiondate,
           issue.assignee AS assignee,
           replace(coalesce(array_to_string(
               [coalesce(c.author, 'None') || ': ' || c.body || chr(10) FOR c IN comments IF contains(c.body, '#S')], ''
           ), ''), 'Desk Bot: Customer writes', 'Customer writes') AS digest
    FROM (SELECT *, 1 AS table_no FROM issues UNION ALL BY NAME SELECT *, 2 AS table_no FROM mail_issues)
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY fetched_at DESC, snapshot_id DESC, table_no DESC) = 1
), changed AS (
    SELECT ticket_id, min(message_id) AS message_id, min(customer) AS customer
    FROM archive a JOIN tracker t USING (ticket_id)
    WHERE a.status NOT IN ('Done', 'Closed')
      AND (a.resolutiondate IS DISTINCT FROM t.resolutiondate OR a.comments IS DISTINCT FROM digest)
    GROUP BY ALL
)
SELECT ticket_id, message_id, t.* EXCLUDE (ticket_id, digest), customer, digest AS comments, true AS updated
FROM tracker t JOIN changed USING (ticket_id)
UNION ALL BY NAME
SELECT *, false AS updated FROM archive ANTI JOIN changed USING (ticket_id)

-- uses: current_issues, ticket_changes, referenced_attachments
SELECT ticket_id, customer AS recipient, 'reports@desk.example' AS cc, summary AS subject,
       'Update on ticket: ' || ticket_id || chr(10) || replace(concat_ws(chr(10),
           'ID: ' || ticket_id,
           'issuetype: ' || coalesce(issuetype, 'None'),
           'status: ' || coalesce(i.status, 'None'),
           'summary: ' || coalesce(summary, 'None'),
           'description: ' || coalesce(description, 'None'),
           'created: ' || coalesce(created::TEXT, 'None'),
           'resolutiondate: ' || coalesce(i.resolutiondate::TEXT, 'None'),
           'assignee: ' || coalesce(assignee, 'None'),
           'customer: ' || coalesce(customer, 'None'),
           'comments: ' || comments
       ), '#S', '') || repeat(chr(10), 3) || 'Reporting desk' AS body,
       coalesce(filenames, []) AS attachments
FROM ticket_changes
JOIN current_issues i USING (ticket_id)
LEFT JOIN (
    SELECT ticket_id, list(filename ORDER BY attachment_no) AS filenames FROM referenced_attachments GROUP BY ALL
) USING (ticket_id)

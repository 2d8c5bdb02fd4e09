-- uses: inbox_mail, mail_triage
SELECT message_id, 'BI-MAIL-' || message_id AS ticket_id, 'BI' AS project, 'Task' AS issuetype,
       m.summary, body AS description, m.sender AS customer
FROM inbox_mail m JOIN mail_triage USING (message_id)
WHERE outcome = 'new_ticket'

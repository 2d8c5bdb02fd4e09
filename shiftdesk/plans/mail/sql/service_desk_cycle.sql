-- uses: new_ticket_rows, reply_comments, ticket_update_mails
SELECT 'new_ticket' AS kind, message_id::TEXT AS source_id, 'chat' AS channel, 'desk-group' AS recipient,
       NULL AS cc, NULL AS subject,
       concat('New ticket ', ticket_id, ': ', summary, chr(10), customer, ' writes: ', description) AS body
FROM new_ticket_rows
UNION ALL
SELECT 'acknowledgement', message_id::TEXT, 'mail', customer, 'reports@desk.example', summary,
       concat('Your request has been registered as ticket ', ticket_id, '.', chr(10), chr(10), 'Reporting desk')
FROM new_ticket_rows
UNION ALL
SELECT 'customer_reply', message_id::TEXT, 'chat', 'desk-group', NULL, NULL,
       concat(comment_text, chr(10), 'Ticket: ', ticket_id)
FROM reply_comments
UNION ALL
SELECT 'update', ticket_id, 'mail', recipient, cc, subject, body FROM ticket_update_mails

-- uses: inbox_mail, mail_screening
SELECT message_id, min(ticket_id) AS ticket_id, m.sender,
       'Customer writes: #S' || regexp_replace(coalesce(body, ''), '(?s)[bB]est regards.*', '') AS comment_text
FROM inbox_mail m
JOIN mail_screening USING (message_id)
JOIN ticket_archive t
    ON t.summary = replace(replace(replace(replace(m.summary, 'FW: ', ''), 'FW:', ''), 'RE: ', ''), 'RE:', '')
WHERE verdict = 'passed' AND status <> 'Done'
GROUP BY ALL

-- uses: inbox_mail, mail_triage
WITH senders AS (
    SELECT m.sender, count(*) AS mails, count(*) FILTER (outcome = 'new_ticket') AS tickets,
           count(*) FILTER (outcome = 'reply') AS replies, min(sent_at) AS first_sent_at
    FROM inbox_mail m JOIN mail_triage USING (message_id)
    GROUP BY ALL
)
SELECT sender, min_by(entry, seq) AS fragment, mails, tickets, replies, first_sent_at
FROM senders JOIN desk_rules ON list_name = 'allow' AND contains(sender, entry)
GROUP BY ALL
HAVING NOT bool_or(ends_with(sender, entry))

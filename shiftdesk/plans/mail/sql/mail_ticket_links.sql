-- uses: mail_triage
WITH tracker AS (
    SELECT ticket_id, min(message_id) AS message_id, min(snapshot_id) AS arrival,
           first(issue.status.name ORDER BY fetched_at DESC, snapshot_id DESC) AS status
    FROM mail_issues GROUP BY ALL
), firsts AS (
    FROM tracker ANTI JOIN ticket_archive USING (ticket_id)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrival) = 1
), mails AS (
    SELECT message_id, ticket_id, if(ticket_id IS NULL, 'pending', 'linked') AS state, sender AS customer, status
    FROM mail_triage LEFT JOIN firsts USING (message_id)
    WHERE outcome = 'new_ticket'
)
FROM mails
UNION ALL
SELECT message_id, ticket_id,
       if(message_id IN (SELECT message_id FROM mails WHERE state = 'linked'), 'duplicate', 'unmatched'), NULL, status
FROM tracker ANTI JOIN mails USING (ticket_id)

-- uses: mail_screening, keyword_scores, reply_comments
SELECT message_id, m.sender, summary,
       CASE WHEN verdict <> 'passed' THEN verdict
            WHEN ticket_id IS NOT NULL THEN 'reply'
            WHEN accepted THEN 'new_ticket'
            ELSE 'low_score' END AS outcome,
       ticket_id AS reply_to,
       CASE WHEN outcome IN ('new_ticket', 'low_score') THEN score END AS score
FROM mail_screening m JOIN keyword_scores USING (message_id) LEFT JOIN reply_comments USING (message_id)

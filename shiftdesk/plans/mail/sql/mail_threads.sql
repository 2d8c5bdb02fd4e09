-- uses: inbox_mail
WITH marked AS (
    SELECT *,
           sent_at > lag(sent_at) OVER (PARTITION BY summary ORDER BY sent_at, message_id) + INTERVAL 72 HOUR AS opens
    FROM inbox_mail
    WHERE summary <> ''
)
SELECT first(message_id ORDER BY sent_at, message_id) AS first_message_id, summary,
       min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS mails, count(DISTINCT sender) AS senders
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY summary ORDER BY sent_at, message_id) AS thread FROM marked)
GROUP BY summary, thread

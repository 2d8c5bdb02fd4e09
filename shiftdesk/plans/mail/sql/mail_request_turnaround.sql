-- uses: inbox_mail, mail_ticket_links
WITH snapshots AS (
    SELECT ticket_id, fetched_at, issue.assignee IS NOT NULL AS assigned,
           [c FOR c IN comments IF contains(c.body, '#S') AND c.author IS DISTINCT FROM 'Desk Bot'] <> [] AS answered,
           coalesce(issue.status.name IN ('Done', 'Closed'), false) AS closed
    FROM mail_issues
    QUALIFY row_number() OVER (PARTITION BY ticket_id, fetched_at ORDER BY snapshot_id DESC) = 1
), steps AS (
    SELECT *, lag(closed) OVER (PARTITION BY ticket_id ORDER BY fetched_at) AS was_closed,
           bool_and(closed) OVER (PARTITION BY ticket_id ORDER BY fetched_at DESC) AS stays_closed
    FROM snapshots
)
SELECT message_id, ticket_id, customer, sent_at,
       date_diff('microsecond', sent_at, min(fetched_at) FILTER (assigned)) / 6e7 AS assign_minutes,
       date_diff('microsecond', sent_at, min(fetched_at) FILTER (answered)) / 6e7 AS answer_minutes,
       date_diff('microsecond', sent_at, min(fetched_at) FILTER (stays_closed)) / 6e7 AS close_minutes,
       count(*) FILTER (was_closed AND NOT closed) AS reopenings
FROM mail_ticket_links JOIN inbox_mail USING (message_id) JOIN steps USING (ticket_id)
WHERE state = 'linked'
GROUP BY message_id, ticket_id, customer, sent_at

SELECT message_id, min_by(route.entry, route.seq) AS task_name,
       CASE WHEN sender_type = 'EX' THEN sender_smtp ELSE sender_address END AS customer,
       'Mail' AS system_name, sent_at, subject, coalesce(len(attachments), 0)::INT AS attachment_count
FROM messages
JOIN desk_rules trusted ON trusted.list_name = 'allow' AND contains(sender_address, trusted.entry)
JOIN desk_rules route ON route.list_name = 'route' AND contains(lower(subject), route.entry)
WHERE folder = 'Reports'
GROUP BY ALL

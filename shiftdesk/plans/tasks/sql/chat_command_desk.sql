-- uses: chat_update_scan
SELECT update_id, chat_id, received_at,
       CASE WHEN contains(lower(text), 'help') THEN 'help'
            WHEN schedule_id IS NULL THEN 'unknown'
            ELSE 'request' END AS kind,
       schedule_id, task_name
FROM chat_update_scan LEFT JOIN schedules ON lower(task_name) = lower(text) AND NOT contains(lower(task_name), 'help')
WHERE text IS NOT NULL AND user_id::TEXT IN (SELECT entry FROM desk_rules WHERE list_name = 'chat_user')

-- uses: mail_task_routing, chat_command_desk, due_tasks
SELECT 'mail' AS origin, message_id AS source_id, task_name, customer, system_name
FROM mail_task_routing
WHERE sent_at <= '2025-01-31 12:00:00'
UNION ALL
SELECT 'chat', schedule_id, task_name, customer, system_name
FROM schedules
WHERE schedule_id IN (SELECT schedule_id FROM chat_command_desk WHERE received_at <= '2025-01-31 12:00:00')
UNION ALL
SELECT 'schedule', schedule_id, task_name, customer, system_name
FROM schedules SEMI JOIN due_tasks USING (schedule_id)

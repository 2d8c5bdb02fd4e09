-- uses: chat_command_desk
SELECT update_id, c.task_name, received_at, min(logged_at) AS served_at,
       (epoch_us(served_at) - epoch_us(received_at)) / 1e6 AS wait_s
FROM chat_command_desk c
LEFT JOIN run_log r ON r.task_name = c.task_name AND logged_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
WHERE kind = 'request'
GROUP BY update_id, c.task_name, received_at

SELECT task_name, logged_at, worker, 'desk-group' AS recipient,
       task_name || CASE status WHEN 'Done' THEN ' done' ELSE ' error: ' || coalesce(error_text, '') END AS body
FROM (SELECT DISTINCT * FROM run_log)
WHERE status IN ('Done', 'Error') AND task_name IN (
    SELECT task_name FROM schedules WHERE CASE WHEN json_valid(params) THEN (params -> '$.push_it')::TEXT = 'true' END
)

-- uses: task_intake
SELECT origin, source_id,
       if(t.customer IS NULL OR (params <> '' AND NOT json_valid(params)), 'Error', 'Done') AS status,
       coalesce(CASE WHEN json_valid(params) THEN (params -> '$.push_it')::TEXT = 'true' END, false) AS notified
FROM task_intake t LEFT JOIN schedules ON origin <> 'mail' AND schedule_id = source_id

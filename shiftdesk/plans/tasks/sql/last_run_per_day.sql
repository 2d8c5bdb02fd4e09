SELECT task_name, logged_at::DATE AS date,
       max(logged_at) AS last_run, max(logged_at) FILTER (status = 'Done') AS last_done,
       count(*) AS runs, count(*) FILTER (status = 'Error') AS errors
FROM (SELECT DISTINCT * FROM run_log)
GROUP BY ALL

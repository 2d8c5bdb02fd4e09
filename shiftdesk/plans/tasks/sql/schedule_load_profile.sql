-- uses: dated_slots
SELECT system_name, date_trunc('minute', slot_at) AS minute_start,
       count(*) AS starts, count(DISTINCT s.task_name) AS tasks
FROM dated_slots JOIN schedules s USING (schedule_id)
WHERE date BETWEEN '2025-02-01' AND '2025-02-07'
GROUP BY ALL

-- uses: dated_slots
WITH today AS (
    SELECT task_name, date_trunc('second', max(logged_at)) AS last_run
    FROM run_log
    WHERE logged_at BETWEEN '2025-01-31' AND '2025-01-31 12:00:00'
    GROUP BY ALL
)
SELECT schedule_id, task_name, last_run, min(slot_at) AS first_slot_at, count(*) AS waiting_slots
FROM dated_slots LEFT JOIN today USING (task_name)
WHERE slot_at BETWEEN '2025-01-31' AND '2025-01-31 12:00:00' AND (last_run IS NULL OR slot_at > last_run)
GROUP BY ALL

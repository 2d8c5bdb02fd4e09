-- uses: dated_slots
SELECT schedule_id, date, count(*) AS slots,
       count(*) FILTER (logged_at <= slot_at + INTERVAL 300 SECOND) AS on_time,
       count(*) FILTER (logged_at > slot_at + INTERVAL 300 SECOND) AS late,
       count(*) FILTER (logged_at IS NULL) AS missed,
       max((epoch_us(logged_at) - epoch_us(slot_at)) // 1000000) AS max_delay_s
FROM dated_slots s
ASOF LEFT JOIN run_log r ON r.task_name = s.task_name AND logged_at::DATE = date AND slot_at <= logged_at
WHERE date <= '2025-01-31'
GROUP BY ALL

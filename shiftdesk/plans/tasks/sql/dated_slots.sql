-- uses: schedule_slots, recurrence_days
SELECT schedule_id, d.task_name, date, date + slot_s * INTERVAL 1 SECOND AS slot_at
FROM recurrence_days d JOIN schedule_slots USING (schedule_id)
WHERE date <= '2025-02-07'

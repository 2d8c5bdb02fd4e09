SELECT schedule_id, task_name, slot_no::INT AS slot_no, (start_s + slot_no * coalesce(freq_s, 0))::INT AS slot_s
FROM (
    SELECT *, unnest(generate_series(0, CASE WHEN start_s >= end_s THEN 0
        ELSE least(ceil((end_s - start_s) / freq_s), floor((86399 - start_s) / freq_s))::BIGINT END)) AS slot_no
    FROM schedules
    WHERE start_s BETWEEN 0 AND 86399 AND end_s BETWEEN 0 AND 86399 AND (start_s >= end_s OR freq_s > 0)
)

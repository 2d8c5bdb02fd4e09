SELECT schedule_id, task_name, date
FROM (
    SELECT *, unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS date
    FROM schedules
)
WHERE CASE recurrence
      WHEN 'Every day' THEN true
      WHEN 'Every week' THEN list_contains(weekdays, dayname(date))
      WHEN 'Every month' THEN list_contains(days_of_month, day(date)) END

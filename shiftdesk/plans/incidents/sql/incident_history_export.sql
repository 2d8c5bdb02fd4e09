SELECT date_trunc('week', started_at)::DATE AS week_start, started_at::DATE AS date, week(started_at)::INT AS iso_week,
       region, description, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 * affected_staff AS staff_minutes_lost,
       (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS duration_minutes,
       contact_count, affected_staff, incident_id, impact, worst_sl, worst_lcr, notes, corrective_actions,
       CASE impact WHEN 'maximum' THEN 'red' WHEN 'high' THEN 'orange' WHEN 'medium' THEN 'yellow' END AS severity
FROM incidents
WHERE started_at IS NOT NULL

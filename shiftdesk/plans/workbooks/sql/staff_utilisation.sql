-- uses: staff_time_load
SELECT site, project, date_trunc('week', date)::DATE AS week_start,
       coalesce(sum(timesheet_plus_overtime), 0) AS paid_hours,
       sum(coalesce(talk, 0) + coalesce(hold, 0) + coalesce(wrap_up, 0)) AS handling_hours,
       coalesce(handling_hours / nullif(handling_hours + coalesce(sum(waiting), 0), 0), 0) AS occupancy,
       coalesce(sum(logged_in) / nullif(paid_hours, 0), 0) AS logged_in_share,
       coalesce(sum(overtime) / nullif(paid_hours, 0), 0) AS overtime_share
FROM staff_time_load
GROUP BY site, project, week_start

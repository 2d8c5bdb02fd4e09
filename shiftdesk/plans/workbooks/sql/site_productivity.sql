-- uses: service_kpis_load, staff_time_load
SELECT site, date, handled, paid_hours,
       sum(handled) FILTER (paid_hours IS NOT NULL) OVER week
           / nullif(sum(paid_hours) FILTER (handled IS NOT NULL) OVER week, 0) AS calls_per_hour_7d
FROM (SELECT site, date, sum(handled) AS handled FROM service_kpis_load GROUP BY ALL)
FULL JOIN (SELECT site, date, sum(timesheet_plus_overtime) AS paid_hours FROM staff_time_load GROUP BY ALL)
    USING (site, date)
WINDOW week AS (PARTITION BY site ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)

WITH weeks AS (
    SELECT region, date_trunc('week', started_at)::DATE AS week_start,
           count(*) AS incidents,
           count(*) FILTER (impact IN ('high', 'maximum')) AS severe,
           count(*) FILTER (ended_at IS NULL) AS unfinished,
           coalesce(sum(lasted_m * affected_staff) FILTER (lasted_m >= 0), 0) AS staff_minutes_lost
    FROM (SELECT DISTINCT *, (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS lasted_m FROM incidents)
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, p.staff_minutes_lost AS previous_lost
FROM weeks w LEFT JOIN weeks p ON p.region IS NOT DISTINCT FROM w.region AND p.week_start = w.week_start - 7

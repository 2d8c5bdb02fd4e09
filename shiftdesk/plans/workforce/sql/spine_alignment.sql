-- uses: queue_actuals, forecast_workload, staffing_levels
WITH skill_days AS (
    SELECT skill_name,
           unnest((SELECT list(DISTINCT local_date) FROM bridge_time_zone WHERE time_zone_code = 'MSK')) AS local_date
    FROM (SELECT DISTINCT skill_name FROM queue_skills WHERE target_skill_id IS NOT NULL)
), grid AS (
    SELECT local_date,
           unnest((SELECT list(DISTINCT interval_name) FROM bridge_time_zone WHERE local_interval <= 1000))
               AS interval_name,
           skill_name
    FROM skill_days
)
SELECT grid.*, true AS on_spine, skill_id, answered, calls AS forecast_calls, on_shift, required
FROM grid
LEFT JOIN queue_actuals USING (local_date, interval_name, skill_name)
LEFT JOIN forecast_workload USING (local_date, interval_name, skill_name)
LEFT JOIN staffing_levels USING (local_date, interval_name, skill_name)
UNION ALL
SELECT local_date, interval_name, skill_name, false, skill_id, answered, NULL, NULL, NULL
FROM queue_actuals ANTI JOIN grid USING (local_date, interval_name, skill_name)
UNION ALL
SELECT local_date, interval_name, skill_name, false, NULL, NULL, calls, NULL, NULL
FROM forecast_workload ANTI JOIN grid USING (local_date, interval_name, skill_name)
UNION ALL
SELECT local_date, interval_name, skill_name, false, NULL, NULL, NULL, on_shift, required
FROM staffing_levels ANTI JOIN grid USING (local_date, interval_name, skill_name)

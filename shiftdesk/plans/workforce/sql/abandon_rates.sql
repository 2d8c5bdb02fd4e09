-- uses: interval_service_level, queue_actuals, forecast_workload, staffing_levels
SELECT skill_id, skill_name, local_date, interval_name, offered, abandoned / offered AS actual
FROM interval_service_level
JOIN queue_actuals USING (local_date, interval_name, skill_id, skill_name)
JOIN forecast_workload USING (local_date, interval_name, skill_name)
JOIN staffing_levels USING (local_date, interval_name, skill_name)
WHERE interval_name <> 'Unassigned' AND local_date >= '2025-01-25'
  AND offered > 0 AND abandoned IS NOT NULL AND calls > 0 AND on_shift > 0

-- uses: skill_plans
SELECT local_date, interval_name, skill_name,
       sum(scheduled_m) FILTER (scenario = 2) / 15 AS on_shift,
       sum(required_m) FILTER (scenario = 3) / 30 AS required,
       sum(required_with_shrinkage_m) FILTER (scenario = 3) / 30 AS required_with_shrinkage,
       sum(scheduled_m) FILTER (scenario = 3) / 30 AS scheduled
FROM skill_plans
WHERE kind = 'staffing' AND scenario IN (2, 3)
GROUP BY ALL

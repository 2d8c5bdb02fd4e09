-- Each plan fact in head-office time, once per name of its mart skill.
SELECT b.local_date, b.interval_name, s.skill_name, p.*
FROM fact_plan p
JOIN (SELECT DISTINCT skill_id, skill_name FROM queue_skills WHERE target_skill_id IS NOT NULL) s USING (skill_id)
JOIN bridge_time_zone b USING (date_id, interval_id)
WHERE b.time_zone_code = 'MSK'

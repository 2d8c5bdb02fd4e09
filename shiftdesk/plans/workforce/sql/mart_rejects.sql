-- uses: queue_actuals
SELECT region_id, group_id, target_skill_id, local_date, interval_name, skill_id, skill_name,
       answered, abandoned, answered_in_target, talk_s, after_call_s
FROM queue_actuals
JOIN (SELECT DISTINCT skill_id, region_id, group_id, target_skill_id FROM queue_skills) USING (skill_id)
WHERE target_skill_id IS NOT NULL
  AND interval_name NOT IN (SELECT interval_name FROM bridge_time_zone WHERE local_interval <= 1000)

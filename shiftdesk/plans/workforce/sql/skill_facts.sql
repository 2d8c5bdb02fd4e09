-- Each call fact in head-office time, once per row that links its queue to a mart skill.
SELECT b.local_date, b.local_interval, b.interval_name,
       s.skill_id, s.skill_name, s.region_id, s.group_id, s.target_skill_id,
       f.offered + f.overflow_in AS offered, f.answered, f.abandoned, f.answered_in_target, f.talk_s, f.after_call_s
FROM fact_queue f
JOIN queue_skills s USING (queue_id)
JOIN bridge_time_zone b USING (date_id, interval_id)
WHERE s.target_skill_id IS NOT NULL AND b.time_zone_code = 'MSK'

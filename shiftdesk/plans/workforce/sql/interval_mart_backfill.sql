-- uses: queue_actuals, forecast_workload, staffing_levels
SELECT x.region_id, x.group_id, x.target_skill_id, local_date AS date, left(interval_name, 5) AS "interval",
       a.answered AS answered_fact_calls,
       f.calls AS forecasted_calls,
       a.abandoned + a.answered AS fact_calls,
       f.talk_s_per_call AS forecasted_talk_time_att_s,
       f.calls AS forecasted_calls_att,
       a.talk_s AS fact_talk_time_att_s,
       a.answered AS fact_answered_calls_att_s,
       a.after_call_s AS forecasted_talk_time_acw_s,
       f.calls AS forecasted_calls_acw,
       f.after_call_s_per_call AS fact_talk_time_acw_s,
       a.answered AS fact_answered_calls_acw,
       s.required AS forecasted_resources_rm,
       s.required_with_shrinkage AS forecasted_resources_rm_incl_shrinkage,
       s.scheduled AS scheduled_resources_rm_plan_mc,
       s.on_shift AS scheduled_resources_rm_default,
       s.required AS forecasted_resources_absents,
       s.required_with_shrinkage AS forecasted_resources_absents_incl_shrinkage,
       a.answered_in_target AS answered_calls_within_sl
FROM queue_actuals a
JOIN (SELECT DISTINCT skill_id, region_id, group_id, target_skill_id FROM queue_skills) x USING (skill_id)
LEFT JOIN forecast_workload f USING (local_date, interval_name, skill_name)
LEFT JOIN staffing_levels s USING (local_date, interval_name, skill_name)
WHERE x.target_skill_id IS NOT NULL
  AND interval_name IN (SELECT interval_name FROM bridge_time_zone WHERE local_interval <= 1000)
